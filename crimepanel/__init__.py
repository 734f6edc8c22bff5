"""crimepanel: harmonize Brazil's public crime statistics on Spark.

The package turns landed spreadsheet rows whose layout, vocabulary and units drift
from year to year into stable place × month × indicator panels, and offers
DataFrame operators to filter, roll up, rate, attach boundaries to and reconcile
those panels.  Every function takes and returns Spark DataFrames; nothing is
collected to the driver except small, bounded argument vocabularies.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
