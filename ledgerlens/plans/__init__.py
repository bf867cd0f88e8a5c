"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the exports it needs from
``data_dir``, writes the tables its job produces and returns its result DataFrame."""
