import sys

from reelfold.cli import main

sys.exit(main())
