"""Subscription revenue analytics on Spark.

Raw billing exports → clean tables (``plans.load``) → stored models (the
monthly revenue ledger, overview, cohorts, health and risk, profile views) →
reports and data-quality checks. ``ledgerlens.jobs`` exposes every job as a
function of ``(spark, source_dir)``.
"""
