"""The flight record: declared schema and column roles.

Only the flight recipes know these names; the operators take column lists.
"""

from __future__ import annotations

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# The 29 fields of a delivered flight record, in file order, with their types.
FLIGHT_FIELDS = [
    ("Year", "string"),
    ("Month", "string"),
    ("DayofMonth", "string"),
    ("DayOfWeek", "string"),
    ("DepTime", "string"),
    ("CRSDepTime", "string"),
    ("ArrTime", "string"),
    ("CRSArrTime", "string"),
    ("UniqueCarrier", "string"),
    ("FlightNum", "string"),
    ("TailNum", "string"),
    ("ActualElapsedTime", "int"),
    ("CRSElapsedTime", "int"),
    ("AirTime", "int"),
    ("ArrDelay", "int"),
    ("DepDelay", "int"),
    ("Origin", "string"),
    ("Dest", "string"),
    ("Distance", "int"),
    ("TaxiIn", "int"),
    ("TaxiOut", "int"),
    ("Cancelled", "int"),
    ("CancellationCode", "string"),
    ("Diverted", "int"),
    ("CarrierDelay", "int"),
    ("WeatherDelay", "int"),
    ("NASDelay", "int"),
    ("SecurityDelay", "int"),
    ("LateAircraftDelay", "int"),
]
FLIGHT_COLUMNS = [name for name, _ in FLIGHT_FIELDS]
INT_COLUMNS = [name for name, t in FLIGHT_FIELDS if t == "int"]
TEXT_COLUMNS = [name for name, t in FLIGHT_FIELDS if t == "string"]
FLIGHT_SCHEMA = StructType(
    [StructField(n, IntegerType() if t == "int" else StringType(), True) for n, t in FLIGHT_FIELDS]
)
HEADER_LINE = ",".join(FLIGHT_COLUMNS)

# Columns unknown at take-off; they would leak the answer into the model.
FORBIDDEN_COLUMNS = [
    "ArrTime",
    "ActualElapsedTime",
    "AirTime",
    "TaxiIn",
    "Diverted",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]
CANCELLATION_COLUMNS = ["Cancelled", "CancellationCode"]
CLEAN_COLUMNS = [c for c in FLIGHT_COLUMNS if c not in FORBIDDEN_COLUMNS + CANCELLATION_COLUMNS]

# Dropped once the calendar key and the departure day part are derived; the
# scheduled duration goes as collinear with Distance.
DATE_PART_COLUMNS = ["Year", "Month", "DayofMonth"]
REDUNDANT_COLUMNS = ["CRSDepTime", "CRSArrTime", "CRSElapsedTime"]

CLOCK_COLUMNS = ["DepTime", "CRSDepTime", "ArrTime", "CRSArrTime"]

LABEL = "ArrDelay"
# Numeric columns imputed with their truncated mean, the label included.
NUMERIC_COLUMNS = ["ArrDelay", "DepDelay", "TaxiOut", "Distance"]
# Numeric predictors in feature-vector order.
NUMERIC_FEATURES = ["DepDelay", "TaxiOut", "Distance"]
# Categorical predictors in feature-vector order.
CATEGORICAL_COLUMNS = ["DayOfWeek", "DepTime", "UniqueCarrier", "FlightNum", "TailNum", "Origin", "Dest", "Date"]
# The twelve-column modelling table, in order.
MODELLING_COLUMNS = [
    "DayOfWeek",
    "DepTime",
    "UniqueCarrier",
    "FlightNum",
    "TailNum",
    "ArrDelay",
    "DepDelay",
    "Origin",
    "Dest",
    "Distance",
    "TaxiOut",
    "Date",
]
# Numeric columns profiled before imputation.
PROFILED_NUMERIC = ["CRSElapsedTime", "ArrDelay", "DepDelay", "Distance", "TaxiOut"]
# Candidate predictors whose correlation is inspected.
CORR_CANDIDATES = ["DepDelay", "CRSElapsedTime", "Distance", "TaxiOut"]

# Fields of a take-off message besides its id and arrival time.
DEPARTURE_FIELDS = [
    "Year",
    "Month",
    "DayofMonth",
    "DayOfWeek",
    "DepTime",
    "CRSDepTime",
    "CRSArrTime",
    "UniqueCarrier",
    "FlightNum",
    "TailNum",
    "CRSElapsedTime",
    "DepDelay",
    "Origin",
    "Dest",
    "Distance",
    "TaxiOut",
]
