"""turnstile: roster and membership analytics on Spark.

Who belonged to which group in which period, and how that changed: the
package turns captured web pages and roster feeds into team and
team-season tables, computes roster size, season-over-season retention,
tenure, experience and returning shares, and reports them nationally, per
conference and per team, with trend curves and regressions. Every job is
a composition of DataFrame operations; see ``turnstile.plans`` for the
jobs and ``turnstile.operators`` for the building blocks.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
