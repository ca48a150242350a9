"""Ready-made analyses and jobs of the click and conversion models.

Each public function takes ``(spark, data_dir)``, reads the project's tables
from ``data_dir`` (one ``<table>.parquet`` each) and returns a DataFrame.
Jobs that publish tables write below ``catlogit.session.output_root``.
"""
