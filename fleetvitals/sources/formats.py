"""Reader and writer options that let every value round-trip unchanged."""

import uuid

# On the local filesystem, Hadoop writes a checksum file next to every file and fails to read files that
# were edited afterwards. These options disable checksums; other filesystems ignore them.
NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_CSV = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **NO_LOCAL_CHECKSUMS,
}

# The CSV parser allocates a new buffer per file. The 2 MB default is far larger than most tables in a bundle.
CSV_BUFFER_CHARS = 1 << 15

_CSV_READING = {
    "multiLine": "true",
    "inputBufferSize": str(CSV_BUFFER_CHARS),
    # Null is written as an empty field and an empty string as "". Spark reads both as null unless
    # `nullValue` is non-empty, so use a sentinel that appears in no file.
    "nullValue": f"null-{uuid.uuid4().hex}",
    # This defaults to the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
}

WRITE_OPTIONS = {"csv": _CSV, "text": NO_LOCAL_CHECKSUMS, "parquet": NO_LOCAL_CHECKSUMS}
READ_OPTIONS = {
    "csv": _CSV | _CSV_READING,
    "text": NO_LOCAL_CHECKSUMS | {"wholetext": "true"},
    "parquet": {},
    "binaryFile": NO_LOCAL_CHECKSUMS,
}
