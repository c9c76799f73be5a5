"""ledgerpanel: company financial panels on Spark.

Standardizes long-format filing facts into balance sheets, income statements
and cash-flow statements; rolls prices, market capitalizations and macro
series up to months and quarters; joins them into a company-by-quarter
panel; and labels, trains, evaluates and batch-scores growth classifiers.

Every public function takes and returns Spark DataFrames (or fitted MLlib
models) and never collects data rows to the driver, so the same code runs on
a laptop and on a cluster.
"""

__version__ = "0.1.0"
