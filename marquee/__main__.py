"""``python -m marquee ...`` runs the command line (see ``marquee.cli``)."""

import sys

from marquee.cli import main

sys.exit(main())
