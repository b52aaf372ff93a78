"""Bill insurance agencies for the paid reports they order on quotes that never bind."""

__version__ = "0.1.0"
