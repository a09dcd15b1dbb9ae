"""Record types shared by the order-event jobs."""

from pyspark.sql import types as T

ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("category", T.StringType()),
])

# The lifecycle milestones in stage order, with their status and own date field.
STAGES = [
    ("OrderCreated", "CREATED", "createdDate"),
    ("OrderValidated", "VALIDATED", "validatedDate"),
    ("OrderApproved", "APPROVED", "approvedDate"),
    ("OrderShipped", "SHIPPED", "shippedDate"),
    ("OrderCompleted", "COMPLETED", "completedDate"),
]
EVENT_NAMES = [s[0] for s in STAGES]
DATE_FIELDS = [s[2] for s in STAGES]

# The canonical order event that both the text log and the JSON feed decode to.
ORDER_EVENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("eventName", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("orderId", T.StringType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("items", T.ArrayType(ITEM)),
] + [T.StructField(d, T.TimestampType()) for d in DATE_FIELDS])

# The payload as written: dates are still text, plus a slot for unreadable input.
CORRUPT = "_corrupt_record"
ORDER_PAYLOAD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("orderId", T.StringType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("items", T.ArrayType(ITEM)),
] + [T.StructField(d, T.StringType()) for d in DATE_FIELDS] + [
    T.StructField("eventName", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField(CORRUPT, T.StringType()),
])

# Only the structure of a payload: string fields cannot mismatch their type, so a
# parse failure here means the text is not a JSON object at all.
PAYLOAD_SHAPE = T.StructType([
    T.StructField("orderId", T.StringType()),
    T.StructField(CORRUPT, T.StringType()),
])

EVENT_COLUMNS = ["line_id"] + [f.name for f in ORDER_EVENT.fields]
