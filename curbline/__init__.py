"""Street-level analytics of police incident records on PySpark."""

from curbline.functions.calendar import YearRange
from curbline.functions.offenses import OffenseRules
from curbline.functions.projection import UtmZone
from curbline.settings import Settings

__all__ = ["OffenseRules", "Settings", "UtmZone", "YearRange"]
