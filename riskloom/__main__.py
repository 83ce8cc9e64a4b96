"""Run a job with ``python -m riskloom`` or ``spark-submit riskloom/__main__.py``."""

from riskloom.cli import main

if __name__ == "__main__":
    main()
