"""The proto3 metric message and its Base64 text form, as Arrow-batched column functions.

Message fields, by number: 1 metricName (string), 2 value (double), 3 timestamp (string),
4 host (string), 5 region (string). proto3 writes fields in number order and leaves out those at
their default ('' and 0.0), so an absent field reads back as '' or 0.0, never as null.

Spark has no built-in protobuf codec without the optional spark-protobuf package, so encoding and
decoding run in pandas UDFs (Arrow batches per task) with the ``protobuf`` runtime and a
descriptor built in code. Base64 validation, encoding and decoding stay on the JVM.

The UDFs are shipped to Python workers by value (this module is registered with cloudpickle),
so executors need the ``protobuf`` runtime but not this package.
"""

from __future__ import annotations

import functools
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqueduct.schemas import METRIC_FIELDS

# Standard alphabet, padded, no line breaks or other characters; the empty text is valid.
_BASE64_PADDED = r"\A([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECODED = T.StructType(
    [T.StructField("accepted", T.BooleanType())]
    + [T.StructField(n, T.DoubleType() if n == "value" else T.StringType()) for n in METRIC_FIELDS]
)


def build_message_class():
    """A fresh message class for one metric reading, from a descriptor built in code."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    proto = descriptor_pb2.FileDescriptorProto(
        name="aqueduct_metric.proto", package="aqueduct", syntax="proto3")
    message = proto.message_type.add(name="MetricReading")
    kinds = {"value": descriptor_pb2.FieldDescriptorProto.TYPE_DOUBLE}
    for number, name in enumerate(METRIC_FIELDS, start=1):
        message.field.add(name=name, number=number,
                          type=kinds.get(name, descriptor_pb2.FieldDescriptorProto.TYPE_STRING),
                          label=descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("aqueduct.MetricReading"))


@functools.lru_cache(maxsize=1)
def metric_message_class():
    """The message class, built once per process."""
    return build_message_class()


def _encode(cls, metric_name, value, timestamp, host, region) -> bytes:
    return cls(metricName=metric_name, value=value, timestamp=timestamp, host=host,
               region=region).SerializeToString()


def _decode(cls, data: bytes):
    from google.protobuf.message import DecodeError

    try:
        m = cls.FromString(data)
    except (DecodeError, ValueError, TypeError):
        return None
    return m.metricName, m.value, m.timestamp, m.host, m.region


def encode_reading(metric_name: str, value: float, timestamp: str, host: str, region: str) -> bytes:
    """proto3 bytes of one reading; every argument must be non-null."""
    return _encode(metric_message_class(), metric_name, value, timestamp, host, region)


def decode_reading(data: bytes):
    """The five fields of one message, or None when the bytes do not parse."""
    return _decode(metric_message_class(), data)


@F.pandas_udf(T.BinaryType())
def _encode_batch(name: pd.Series, value: pd.Series, timestamp: pd.Series, host: pd.Series,
                  region: pd.Series) -> pd.Series:
    cls = build_message_class()
    return pd.Series([_encode(cls, *row) for row in zip(name, value, timestamp, host, region)],
                     dtype=object)


@F.pandas_udf(_DECODED)
def _decode_batch(payload: pd.Series) -> pd.DataFrame:
    cls = build_message_class()
    decoded = [None if data is None else _decode(cls, bytes(data)) for data in payload]
    return pd.DataFrame({
        "accepted": [d is not None for d in decoded],
        **{name: [None if d is None else d[i] for d in decoded]
           for i, name in enumerate(METRIC_FIELDS)},
    })


def encode_metric(metric_name, value, timestamp, host, region) -> Column:
    """proto3 bytes of a reading. Callers reject rows with null fields first: proto3 would
    write a null exactly like '' or 0.0."""
    return _encode_batch(F.col(metric_name) if isinstance(metric_name, str) else metric_name,
                         *[F.col(c) if isinstance(c, str) else c
                           for c in (value, timestamp, host, region)])


def base64_text(binary: Column) -> Column:
    """Standard padded Base64 of bytes, on one line (Spark's encoder breaks lines at 76)."""
    return F.regexp_replace(F.base64(binary), r"[\r\n]", "")


def is_base64_text(text: Column) -> Column:
    """True for standard padded Base64 with no other characters (line breaks included)."""
    return F.coalesce(text.rlike(_BASE64_PADDED), F.lit(False))


def decode_metric_base64(payload: Column) -> Column:
    """Decode a Base64 text payload into a struct of ``accepted`` and the five fields.

    A null payload, text that is not strict Base64, or bytes that do not parse as the message
    give ``accepted`` false and null fields.
    """
    text = payload.cast("string")
    valid = is_base64_text(text)
    binary = F.when(valid, F.unbase64(text))
    decoded = _decode_batch(binary)
    accepted = valid & decoded["accepted"]
    return F.struct(accepted.alias("accepted"),
                    *[F.when(accepted, decoded[name]).alias(name) for name in METRIC_FIELDS])
