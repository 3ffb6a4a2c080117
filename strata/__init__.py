"""Layered (landing, bronze, silver, gold) analytics jobs for Apache Spark."""

from strata.runtime import build_session
from strata.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
