"""Care-gap analytics on Apache Spark.

Finds patients who have a diagnosis but lack the recommended therapy or miss a lab target.
"""

from gapscope.measures import DrugClass, LabTarget, Measure
from gapscope.records import Records

__all__ = ["DrugClass", "LabTarget", "Measure", "Records"]
__version__ = "0.1.0"
