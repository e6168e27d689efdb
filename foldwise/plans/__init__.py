"""End-to-end jobs for the four workloads; each public job is a function of
``(spark, root)`` where ``root`` is the folder holding the input tables."""
