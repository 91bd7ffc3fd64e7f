"""Load rooms and students into Spark tables with enforced constraints, then build and export reports."""

__version__ = "0.2.0"
