"""Entry point for ``python -m greffe`` and for ``spark-submit``."""

from greffe.cli import main

if __name__ == "__main__":
    main()
