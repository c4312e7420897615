"""loginwatch: account-sharing detection over sign-in events, built on Spark.

Every login is joined to its user's profile and to the location of its IP,
judged against a ten-minute session that only accepted logins refresh, and
labelled ``No``, ``NewDeviceSignIn``, ``SignInAlert`` or
``NewDeviceSignIn/SignInAlert``.  The same rule runs over stored tables
(batch) and over Structured Streaming.  Around it sit the preparation jobs
that build the lookup tables, the reports (notifications, run metrics) and
monitoring aggregates.

Subpackages:

* ``functions`` - Column builders (integer text, IPv4 numbers, the rule).
* ``sources``   - table readers and writers (Parquet, CSV, text, Kafka).
* ``operators`` - DataFrame -> DataFrame steps (decode, enrich, sessions,
  reports, preparation, analytics).
* ``plans``     - named jobs of (spark, data_dir) returning a DataFrame.
* ``streaming`` - the streaming detector and stream consumers.
"""

ALERT_NONE = "No"
ALERT_NEW_DEVICE = "NewDeviceSignIn"
ALERT_SIGN_IN = "SignInAlert"
ALERT_BOTH = "NewDeviceSignIn/SignInAlert"

# Session lifetime in seconds: a session exactly this old has expired.
DEFAULT_TTL_S = 600
