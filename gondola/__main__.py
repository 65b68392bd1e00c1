import sys

from gondola.cli import main

sys.exit(main())
