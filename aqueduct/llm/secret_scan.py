"""Find credentials in every version of a text, scanning each distinct text once per rule set.

Texts are blobs, named by their SHA-256. A ledger table holds, for each blob and version of the rules,
what was found. A run scans only blobs that the ledger lacks under the current rules, appends what it
finds, and joins the ledger back to every row that holds a blob, under whatever path or date.
"""

from __future__ import annotations

import re
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct.session import job_folder

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: A private key from its BEGIN line through its END line. Without an END line, it goes on through the
#: headers and Base64 that follow, whose last line may be short; line ends may be escaped or quoted.
KEY_NAME = r"(?:[A-Z0-9]+ ){0,3}PRIVATE KEY(?: BLOCK)?-----"
BETWEEN = r"""(?:\\[nrt]|[\s"'>|#*,;\\]|\+(?=\s))*"""
KEY_LINE = r"(?:(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset): [^\n\\]*|[A-Za-z0-9+/=]{20,})"
LAST_LINE = r"""[A-Za-z0-9+/=]+(?=\\[nr]|["']|[^\S\n]*(?:\n|\Z))"""
PRIVATE_KEY = re.compile(rf"-----BEGIN {KEY_NAME}(?:[^-]*(?:-(?!----(?:BEGIN|END) )[^-]*)*-----END {KEY_NAME}"
                         rf"|(?:{BETWEEN}{KEY_LINE})*(?:{BETWEEN}{LAST_LINE})?)")
#: Kind and pattern of each rule, in the order in which spans with the same start are listed.
RULES: list[tuple[str, re.Pattern]] = [
    ("assign", ASSIGN),
    ("access", re.compile(r"AKIA[A-Z0-9]{16,}")),
    ("hex", re.compile(r"[0-9a-f]{24,}")),
    ("private_key", PRIVATE_KEY),
    ("web_token", re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]+")),
    ("code_host", re.compile(r"gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}|glpat-[A-Za-z0-9_-]{20,}")),
    ("chat_token", re.compile(r"xox[abeoprs]-[A-Za-z0-9-]{10,}")),
    ("cloud_key", re.compile(r"AIza[A-Za-z0-9_-]{35}")),
    ("payment_key", re.compile(r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}")),
    ("url_login", re.compile(r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]+:[^\s/:@]{3,}@")),
]
#: Text that a rule's matches always hold, so that most texts need no search; case doesn't count for assign.
HINTS = {"access": "AKIA", "private_key": "PRIVATE KEY", "web_token": "eyJ", "chat_token": "xox", "cloud_key": "AIza",
         "payment_key": "k_", "url_login": "://"}
ASSIGN_HINTS = "passw", "secret", "token", "apikey", "api_key"
BASE_KINDS = "assign", "access", "hex"
#: Changes with any rule, so that every blob is scanned anew under changed rules.
RULE_VERSION = sha256(repr([(k, p.pattern, p.flags) for k, p in RULES]).encode()).hexdigest()[:16]
SPANS = "array<struct<kind:string,start:long,end:long>>"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each finding, in code points, by start and then in the order of the rules.

    Each rule's matches are the leftmost ones that don't overlap. An assigned value counts from six
    characters on.
    """
    found = []
    for order, (kind, pattern) in enumerate(RULES):
        if kind == "assign":
            lower = text.lower()
            if any(hint in lower for hint in ASSIGN_HINTS):
                found += [(m.start(), order, m.end()) for m in pattern.finditer(text) if len(m[1]) >= 6]
        elif HINTS.get(kind, "") in text:
            found += [(m.start(), order, m.end()) for m in pattern.finditer(text)]
    return [(RULES[order][0], start, end) for start, order, end in sorted(found)]


def secret_spans(text: Column) -> Column:
    """What ``find_secrets`` finds in a text column, as an array of kind, start and end."""
    shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        found = (find_secrets(text.as_py() or "") for text in texts)
        return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in each] for each in found], shape)

    return find(text)


def blob_name(text: Column) -> Column:
    """The SHA-256 of a text; a null text is the empty blob."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_new_blobs(spark: SparkSession, docs: DataFrame, ledger: str, text_col: str = "text") -> None:
    """Scan the distinct texts that ``ledger`` lacks under the current rules, and append what is found.

    ``ledger`` is a folder of Parquet files, made by the first run. A run that is broken off leaves it
    as it was.
    """
    blobs = docs.select(blob_name(F.col(text_col)).alias("blob"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    folder = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        known = spark.read.parquet(ledger).where(F.col("rule_version") == RULE_VERSION).select("blob")
        blobs = blobs.join(known, "blob", "left_anti")
    (blobs.groupBy("blob").agg(F.first("text").alias("text"))
     .select("blob", F.lit(RULE_VERSION).alias("rule_version"), secret_spans(F.col("text")).alias("spans"))
     .write.mode("append").parquet(ledger))


def scan_secrets(docs: DataFrame, ledger: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, blob and spans, an array of kind, start and end.

    Without a ``ledger``, a new one is made in the session's shared folder. A null text counts as
    empty; repeated rows stay.
    """
    spark = docs.sparkSession
    ledger = ledger or job_folder(spark, "secret_ledger")
    scan_new_blobs(spark, docs, ledger, text_col)
    known = spark.read.parquet(ledger).where(F.col("rule_version") == RULE_VERSION).select("blob", "spans")
    return docs.select(F.col(id_col), blob_name(F.col(text_col)).alias("blob")).join(known, "blob").select(id_col, "blob", "spans")


def span_list(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as kind:start:end, joined by commas; only those of ``kinds`` if given."""
    kept = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, ledger: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, how many values of the base kinds it holds, a digest of their spans, and all spans."""
    found = scan_secrets(docs, ledger, id_col, text_col)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(id_col, *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
                        F.sha2(span_list(F.col("spans"), BASE_KINDS), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each found span replaced by [SECRET]; overlapping spans become one."""
    @F.arrow_udf("string")
    def replace(texts: pa.Array, found: pa.Array) -> pa.Array:
        result = []
        for text, each in zip(texts.to_pylist(), found.to_pylist()):
            if text is not None and each:
                parts, done, closed = [], 0, 0
                for s in sorted(each, key=lambda s: s["start"]):
                    if s["start"] >= closed:
                        parts += [text[done:s["start"]], "[SECRET]"]
                    closed = done = max(done, s["end"])
                text = "".join(parts) + text[done:]
            result.append(text)
        return pa.array(result, pa.string())

    return replace(text, spans)
