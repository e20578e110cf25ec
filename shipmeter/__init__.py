"""Lead time and deploy frequency of software teams, computed on Spark from merged pull requests."""

__version__ = "0.1.0"
