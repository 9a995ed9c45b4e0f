"""Reading the platform tables with their declared schemas."""

from ecopulse.sources.tables import TABLE_SCHEMAS, Tables, check_schema

__all__ = ["TABLE_SCHEMAS", "Tables", "check_schema"]
