"""DataFrame transformations. None of them modifies a stored table.

Most are lazy. Those that number rows, iterate or reuse a large result eagerly materialize it in the
shared directory; see ``searchtide.workspace``.
"""
