import sys

from searchtide.cli import main

sys.exit(main())
