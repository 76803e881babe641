import sys

from feedweir.cli import main

sys.exit(main())
