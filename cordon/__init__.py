"""Cordon audits a road toll over taxi trip records with Apache Spark.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame transformations, ``sources``
handles I/O, ``plans`` and ``streaming`` contain the stateful jobs, and ``queries`` runs them against a directory
of tables.
"""

from cordon.plans.audit import run_audit
from cordon.settings import AuditSettings, Comparison, Donor, FraudLimits

__all__ = ["AuditSettings", "Comparison", "Donor", "FraudLimits", "run_audit"]
