"""Entry point for `python -m tremorline` and `spark-submit`."""

from tremorline.cli import main

raise SystemExit(main())
