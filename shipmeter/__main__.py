"""Entry point for `python -m shipmeter`."""

from shipmeter.cli import main

raise SystemExit(main())
