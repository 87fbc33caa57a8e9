"""End-to-end jobs. Each public function takes ``(spark, data_dir)``, reads the
raw tables below ``data_dir`` and returns one published table as a DataFrame.
"""
