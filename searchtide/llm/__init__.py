"""Text corpus preprocessing for language model training.

``quality``               quality scoring by nearest-neighbour voting in a latent semantic space
``language``              hierarchical language identification: family first, then language
``toxicity``              toxicity classification with class-conditional Kneser-Ney models
``licenses``              licence notice detection with MinHash banding over text windows
``url_filter``            URL allowlists and blocklists backed by a Bloom filter cascade
``near_duplicates``       near-duplicate text detection using MinHash with tensored banding
``embedding_duplicates``  near-duplicate embedding detection by counting projection collisions
``decontamination``       detection and removal of benchmark passages in training texts
``chat``                  conversation event log replay and rendering with a loss mask
``packing``               best-fit sequence packing that keeps related documents apart
``queries``               entry points that run each of these on a directory of input tables

Nothing else in the library depends on this package.
"""

from searchtide.session import register_pickle_by_value

register_pickle_by_value(__name__)
