"""Entry point for ``python -m featurewatch``."""

from featurewatch.cli import main

if __name__ == "__main__":
    main()
