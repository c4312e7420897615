"""The sign-in rule as Column expressions.

Three facts decide a verdict: *home* (the profile's home place equals the
IP's city, state or country as a whole value), *known* (the device is an
element of the profile's comma-joined device list, exact text) and *active*
(the user has an accepted login less than ``ttl_s`` seconds ago).  With an
active session a login needs both home and known to pass; without one it
needs either.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loginwatch import ALERT_BOTH, ALERT_NEW_DEVICE, ALERT_NONE, ALERT_SIGN_IN

# Login kinds for the session engine: a login that is home and known is
# always accepted, one that is neither is never accepted, and one with
# exactly one of the two is accepted only without a live session.
KIND_NEITHER = 0
KIND_EITHER = 1
KIND_BOTH = 2


def home_match(home: Column, city: Column, state: Column, country: Column) -> Column:
    """First of 'city', 'state', 'country' that equals the home place, else null."""
    return (
        F.when(home == city, F.lit("city"))
        .when(home == state, F.lit("state"))
        .when(home == country, F.lit("country"))
    )


def is_home(home: Column, city: Column, state: Column, country: Column) -> Column:
    """Whole-value match of home against city, state or country; never null."""
    return F.coalesce(home.isin(city, state, country), F.lit(False))


def is_known(device: Column, device_list: Column) -> Column:
    """Device is an element of the comma-split list (untrimmed, case-sensitive); never null."""
    return F.coalesce(F.array_contains(F.split(device_list, ","), device), F.lit(False))


def login_kind(home: Column, known: Column) -> Column:
    """Kind of a login for the session engine (see module docstring)."""
    return (
        F.when(home & known, F.lit(KIND_BOTH))
        .when(home | known, F.lit(KIND_EITHER))
        .otherwise(F.lit(KIND_NEITHER))
    )


def verdict(active: Column, home: Column, known: Column) -> Column:
    """Map active, home and known to one of the four alert labels."""
    with_session = (
        F.when(home & known, F.lit(ALERT_NONE))
        .when(home, F.lit(ALERT_NEW_DEVICE))
        .otherwise(F.lit(ALERT_SIGN_IN))
    )
    without_session = F.when(home | known, F.lit(ALERT_NONE)).otherwise(F.lit(ALERT_BOTH))
    return F.when(active, with_session).otherwise(without_session)


def location_array(city: Column, state: Column, country: Column) -> Column:
    """[city, state, country] with null elements kept."""
    return F.array(city, state, country)
