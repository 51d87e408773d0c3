"""Declared schemas of the input tables and of the tables the jobs write.

Column names follow the payment switch's data format, including the real
spelling ``oldbalanceOrg`` next to ``newbalanceOrig``.
"""

from pyspark.sql import types as T

# The five transaction types the switch defines, in their canonical spelling.
STANDARD_TYPES = ("CASH_OUT", "TRANSFER", "PAYMENT", "CASH_IN", "DEBIT")

MONEY_COLUMNS = ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")

# Columns of one payment, in the switch's order (the CSV feed uses the same names).
PAYMENT_FIELDS = (
    ("step", T.LongType()),
    ("type", T.StringType()),
    ("amount", T.DoubleType()),
    ("nameOrig", T.StringType()),
    ("oldbalanceOrg", T.DoubleType()),
    ("newbalanceOrig", T.DoubleType()),
    ("nameDest", T.StringType()),
    ("oldbalanceDest", T.DoubleType()),
    ("newbalanceDest", T.DoubleType()),
    ("isFraud", T.IntegerType()),
    ("isFlaggedFraud", T.IntegerType()),
)

TXN_LOG = T.StructType(
    [T.StructField("seq_no", T.LongType())]
    + [T.StructField(name, dtype) for name, dtype in PAYMENT_FIELDS]
)

LOG_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

KNOWN_ACCOUNTS = T.StructType([
    T.StructField("Account_Key", T.LongType()),
    T.StructField("Account_ID", T.StringType()),
])

DIM_ACCOUNT = KNOWN_ACCOUNTS

DIM_TIME = T.StructType([
    T.StructField("Time_Key", T.LongType()),
    T.StructField("step", T.LongType()),
    T.StructField("Hour_of_Day", T.LongType()),
])

FACT_COLUMNS = (
    "Transaction_ID", "Time_Key", "Sender_Account_Key", "Receiver_Account_Key", "type",
    "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "isFraud",
)

ABT_COLUMNS = (
    "Transaction_ID", "Sender_ID", "amount", "type", "sender_tx_count",
    "sender_avg_amount", "amount_vs_avg", "isFraud",
)

ABT = T.StructType([
    T.StructField("Transaction_ID", T.LongType()),
    T.StructField("Sender_ID", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("type", T.StringType()),
    T.StructField("sender_tx_count", T.LongType()),
    T.StructField("sender_avg_amount", T.DoubleType()),
    T.StructField("amount_vs_avg", T.DoubleType()),
    T.StructField("isFraud", T.IntegerType()),
])

STATS_DOCUMENT = T.StructType([
    T.StructField("kpis", T.StructType([
        T.StructField("total_transactions", T.LongType()),
        T.StructField("total_volume", T.DoubleType()),
        T.StructField("total_fraud", T.LongType()),
        T.StructField("fraud_rate", T.DoubleType()),
    ])),
    T.StructField("charts", T.StructType([
        T.StructField("type_chart", T.StructType([
            T.StructField("labels", T.ArrayType(T.StringType())),
            T.StructField("data", T.ArrayType(T.LongType())),
        ])),
        T.StructField("fraud_chart", T.StructType([
            T.StructField("labels", T.ArrayType(T.StringType())),
            T.StructField("data", T.ArrayType(T.LongType())),
        ])),
    ])),
])
