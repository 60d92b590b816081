"""Customer analytics on Spark.

Reusable DataFrame operators for loading delimited extracts into catalog
tables, cleaning and typing them, joining and aggregating them into
per-customer features, profiling their distributions, and training and
evaluating classification and segmentation models with MLlib.  Three worked
cases are built from them: bank credit scoring and prospect segmentation,
telecom churn profiling, and retail sales segmentation.

Subpackages
-----------
sources     catalog tables, delimited files, staging tables, views
functions   column expressions: recodes, safe numeric parsing, hash splits
operators   DataFrame operators: versioning, ranking, profiling, features,
            models and metrics
plans       the end-to-end jobs of the three cases, one function per query
streaming   incremental staging of newly arrived delimited files
"""

__version__ = "0.1.0"
