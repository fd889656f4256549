import sys

from branchtally.cli import main

sys.exit(main())
