import sys

from toposift.cli import main

sys.exit(main())
