"""Entry point for ``python -m crestcast``."""

from crestcast.cli import main

if __name__ == "__main__":
    main()
