"""The named jobs: each a function of ``(spark, base)``, ``base`` being the folder of raw tables."""
