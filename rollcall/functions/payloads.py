"""Request payload helpers: JSON bodies, event start times, upload policy and
base64 photos.  All are column expressions evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIB = 1048576

# MIME types that count as images for upload screening.
IMAGE_TYPES = ["image/jpeg", "image/jpg", "image/png", "image/gif", "image/webp"]
# Word document MIME types accepted for on-duty documents.
WORD_TYPES = [
    "application/msword",
    "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
]
# Extensions accepted for on-duty documents when the MIME type is not.
DOCUMENT_EXTENSIONS = [".jpg", ".jpeg", ".png", ".gif", ".webp", ".pdf", ".doc", ".docx"]
# MIME types accepted for certificates.
CERTIFICATE_TYPES = ["application/pdf", "image/jpeg", "image/jpg", "image/png"]

# Upload policy per upload kind: accepted MIME types, accepted extensions
# (None: the extension is not consulted) and the size limit in bytes.
UPLOAD_POLICY = {
    "profile-photos": (IMAGE_TYPES, None, 5 * MIB),
    "onduty-selfies": (IMAGE_TYPES, None, 5 * MIB),
    "onduty-documents": (IMAGE_TYPES + ["application/pdf"] + WORD_TYPES, DOCUMENT_EXTENSIONS,
                         50 * MIB),
    "certificates": (CERTIFICATE_TYPES, None, 10 * MIB),
}


def file_facts(file: str = "file") -> Column:
    """An uploaded file's kind, name, type and size, without its bytes."""
    f = F.col(file)
    return F.when(f.isNotNull(), F.struct(*[f[n].alias(n) for n in ("kind", "original_name", "mime_type", "size")]))


def file_extension(name: Column) -> Column:
    """Lower-cased extension of a file name including its dot, or null."""
    ext = F.regexp_extract(name, r"(\.[^./\\]*)$", 1)
    return F.when(ext == "", F.lit(None)).otherwise(F.lower(ext))


def screen_reason(kind: Column, mime: Column, name: Column, size: Column) -> Column:
    """Null when the file passes its kind's policy, else unknown_kind,
    bad_type (checked first) or too_large."""
    reason = F.lit("unknown_kind")
    for k in reversed(list(UPLOAD_POLICY)):
        types, exts, limit = UPLOAD_POLICY[k]
        type_ok = F.coalesce(mime.isin(*types), F.lit(False))
        if exts is not None:
            type_ok = type_ok | F.coalesce(file_extension(name).isin(*exts), F.lit(False))
        decision = (
            F.when(~type_ok, F.lit("bad_type"))
            .when(F.coalesce(size > limit, F.lit(False)), F.lit("too_large"))
            .otherwise(F.lit(None).cast("string"))
        )
        reason = F.when(kind == k, decision).otherwise(reason)
    return reason


# Pattern of a clock time HH:mm or HH:mm:ss.
CLOCK_PATTERN = r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"


def start_timestamp(event_date: Column, event_time: Column) -> Column:
    """The event's start as timestamp_ntz: its date at its clock time, where
    HH:mm means seconds 0; null for a missing or unparsable time."""
    ok = event_time.rlike(CLOCK_PATTERN)
    h = F.regexp_extract(event_time, CLOCK_PATTERN, 1).cast("int")
    m = F.regexp_extract(event_time, CLOCK_PATTERN, 2).cast("int")
    s_txt = F.regexp_extract(event_time, CLOCK_PATTERN, 4)
    s = F.when(s_txt == "", F.lit(0)).otherwise(s_txt.cast("int"))
    valid = ok & (h <= 23) & (m <= 59) & (s <= 59)
    return F.when(
        valid & event_date.isNotNull(),
        F.make_timestamp_ntz(F.year(event_date), F.month(event_date), F.dayofmonth(event_date),
                             h, m, s.cast("decimal(16,6)")),
    )


def add_minutes(ts: Column, minutes: Column) -> Column:
    return F.timestamp_add("MINUTE", minutes, ts)


def event_is_over(status: Column) -> Column:
    """Completed or archived, whatever the case and outer spaces."""
    return F.coalesce(F.lower(F.trim(status)).isin("completed", "archived"), F.lit(False))


def registration_closed(status: Column, event_date: Column, starts_at: Column,
                        now: Column) -> Column:
    """Registration is closed for events that are over, dated before the
    day of ``now``, or on that day with a start at or before ``now``; an
    event without a usable time stays open all its day."""
    today = F.to_date(now)
    return (
        event_is_over(status)
        | F.coalesce(event_date < today, F.lit(False))
        | F.coalesce((event_date == today) & (starts_at <= now), F.lit(False))
    )


def grace_minutes(grace: Column) -> Column:
    """Check-in grace in minutes; 15 when the event sets none."""
    return F.coalesce(grace, F.lit(15))


def normalized_time(text: Column) -> Column:
    """A clock time as HH:mm:ss; HH:mm gains :00, other text stays."""
    ok = text.rlike(CLOCK_PATTERN)
    h = F.lpad(F.regexp_extract(text, CLOCK_PATTERN, 1), 2, "0")
    m = F.regexp_extract(text, CLOCK_PATTERN, 2)
    s_txt = F.regexp_extract(text, CLOCK_PATTERN, 4)
    s = F.when(s_txt == "", F.lit("00")).otherwise(s_txt)
    return F.when(ok, F.concat_ws(":", h, m, s)).otherwise(text)


# Fields of an event's QR payload.
QR_SCHEMA = T.StructType([
    T.StructField("eventId", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])


def is_json(text: Column) -> Column:
    """True when the whole text is one JSON value.  Spark's parser stops after
    the first value, so the text is also tried inside an array and an object,
    where anything after the value is an error."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    inside = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.coalesce(alone & (F.size(inside) == 1), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object."""
    return F.coalesce(F.json_object_keys(text).isNotNull(), F.lit(False)) & is_json(text)


def parse_json_object(text: Column, schema: T.StructType) -> Column:
    """The JSON object's fields by ``schema``; all null unless it is an object."""
    return F.when(is_json_object(text), F.from_json(text, schema))


# Pattern that base64 photo data must match in full.
BASE64_PATTERN = r"^[A-Za-z0-9+/]*={0,2}\z"


def photo_payload(data: Column) -> Column:
    """The base64 text of a photo: what follows the first comma, if any."""
    return F.when(F.instr(data, ",") > 0, F.substr(data, F.instr(data, ",") + F.lit(1))).otherwise(data)


def decoded_photo(b64: Column) -> Column:
    """Decoded bytes of base64 text, or null when it cannot be decoded."""
    return F.try_to_binary(b64, F.lit("base64"))
