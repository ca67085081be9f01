"""geoframe: bulk geocoding of US street addresses as Spark DataFrame jobs.

Addresses are normalised and parsed with built-in column expressions, matched
to a street-range table (the gazetteer) by equi-joins, placed on their segment
by integer interpolation, scored, and joined back to the input rows.
"""

from geoframe.schema import RESULT_FIELDS, RESULT_TYPES

__all__ = ["RESULT_FIELDS", "RESULT_TYPES"]
