"""Monthly trip archives: discovery by name, member description, rejects and ingest.

The archive table lists files (path, modification_time, length) with or without their
``content``. One task per archive reads its directory and hands out its CSV members; every
member is then checked, described or parsed in a task of its own, so an archive with many
members is read by many tasks. A bad member still rejects its whole archive: members are
read through first, and only archives that passed are parsed. Without a ``content`` column
tasks open the file by its path, so archives of any size can be read. Values stay text
until Spark types them.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.joins import join_small
from ridelens.workspace import materialize

# The archive readers below run in Python workers. Ship this module's code with
# the tasks so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_MARKER = "bikeshare-tripdata"
START_ALIASES = ("starttime", "start_time", "started at")
REQUIRED_COLUMNS = (
    "started_at",
    "start_station_name",
    "end_station_name",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)
# Headers of the older layout and the current column that each one fills.
OLDER_HEADERS = {
    "stoptime": "ended_at",
    "start station name": "start_station_name",
    "start station id": "start_station_id",
    "start station latitude": "start_lat",
    "start station longitude": "start_lng",
    "end station name": "end_station_name",
    "end station id": "end_station_id",
    "end station latitude": "end_lat",
    "end station longitude": "end_lng",
}
# Headers kept as their own text columns on ingest; any other goes to the ``extra`` map.
TEXT_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
    "usertype",
)
# Fields read as missing in CSV members.
MISSING_TOKENS = ["", "NA", "null", "NaN"]
# Bytes fetched at a time from an archive that is opened by its path.
READ_AHEAD = 8 << 20


def read_archive_folder(spark, root: str) -> DataFrame:
    """List the ``.zip`` files at any depth under ``root``: path, modification_time, length.

    The files themselves are opened by path when they are checked or ingested.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.zip")
        .load(root)
    )
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length")


def base_name(path) -> F.Column:
    """Text after the last ``/``."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def monthly_archive_name(name, marker: str = DEFAULT_MARKER) -> F.Column:
    """A monthly trip archive name: ends in ``.zip``, 10+ characters, six leading digits,
    and contains ``marker`` in any case. The year is not checked."""
    return (
        name.endswith(".zip")
        & (F.length(name) >= 10)
        & name.rlike(r"^[0-9]{6}")
        & F.lower(name).contains(marker.lower())
    )


def discovered(archives: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """The archive rows whose base name qualifies, with ``name`` added (lazy)."""
    named = archives.withColumn("name", base_name("path"))
    return named.where(monthly_archive_name(F.col("name"), marker))


def discover_archives(archives: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """``path, name`` of the monthly trip archives; fails when none qualifies."""
    found = discovered(archives, marker).select("path", "name")
    if found.limit(1).count() == 0:
        raise FileNotFoundError(f"no monthly trip archive matching '{marker}' was found")
    return found


def resolve_start_header(columns: list[str]) -> str | None:
    """The header used as ``started_at``: itself, else the first alias in priority order
    matched without case; None when there is none."""
    if "started_at" in columns:
        return "started_at"
    for alias in ("started_at",) + START_ALIASES:
        for c in columns:
            if c.strip().lower() == alias:
                return c
    return None


def current_names(columns: list[str]) -> list[str]:
    """The header under the current layout's names, whatever its case or age; others stay."""
    start = resolve_start_header(columns)
    names: list[str] = []
    for c in columns:
        plain = c.strip().lower()
        name = "started_at" if c == start else OLDER_HEADERS.get(plain, plain)
        taken = name in names or (name != c and c != start and name in columns)
        names.append(name if name in TEXT_COLUMNS and not taken else c)
    return names


def _is_csv_member(name: str) -> bool:
    return name.lower().endswith(".csv") and not name.startswith("__MACOSX/") and "/__MACOSX/" not in name


def _read_header(zf: zipfile.ZipFile, member: str) -> list[str]:
    with zf.open(member) as fh:
        first = fh.readline()
    text = first.decode("utf-8-sig", errors="replace").rstrip("\r\n")
    # Python's reader stops at 131,072 characters per field unless told otherwise.
    csv.field_size_limit(2**31 - 1)
    return next(csv.reader([text]), []) if text else []


def _count_data_rows(zf: zipfile.ZipFile, member: str) -> int:
    """Lines after the header, not counting empty trailing lines; streamed in chunks."""
    newlines = trailing = 0
    has_content = False
    with zf.open(member) as fh:
        while True:
            chunk = fh.read(1 << 20)
            if not chunk:
                break
            newlines += chunk.count(b"\n")
            body = chunk.rstrip(b"\r\n")
            if body:
                has_content = True
                trailing = chunk[len(body):].count(b"\n")
            else:
                trailing += chunk.count(b"\n")
    if not has_content:
        return 0
    return max(newlines - trailing, 0)


def describe_header(cols: list[str]):
    """(columns, start header, required columns missing after renaming the start header).

    The start header is ``started_at`` as written, else an alias in any case.
    """
    aliased = [c for alias in START_ALIASES for c in cols if c.lower() == alias]
    start = "started_at" if "started_at" in cols else next(iter(aliased), None)
    renamed = ["started_at" if c == start else c for c in cols]
    missing = [c for c in REQUIRED_COLUMNS if c not in renamed]
    return cols, start, missing


# What a damaged or encrypted archive raises while it is opened or read through.
READ_ERRORS = (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, RuntimeError, csv.Error)


def open_archive(path: str, content: bytes | None):
    """A seekable file: the content if it is at hand, else the file at ``path``."""
    if content is not None:
        return io.BytesIO(content)
    from urllib.parse import quote

    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    files, inside = (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return io.BufferedReader(files.open_input_file(inside), READ_AHEAD)


class Pieces(io.RawIOBase):
    """A file of which only some stretches are at hand; the rest reads as zeros."""

    def __init__(self, length: int, pieces: list[tuple[int, bytes]]):
        self.length, self.pieces, self.at = length, pieces, 0

    def seekable(self) -> bool:
        return True

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self.at = offset + {io.SEEK_SET: 0, io.SEEK_CUR: self.at, io.SEEK_END: self.length}[whence]
        return self.at

    def readinto(self, buffer) -> int:
        n = max(0, min(len(buffer), self.length - self.at))
        buffer[:n] = bytes(n)
        for start, data in self.pieces:
            low, high = max(self.at, start), min(self.at + n, start + len(data))
            if low < high:
                buffer[low - self.at : high - self.at] = memoryview(data)[low - start : high - start]
        self.at += n
        return n


def csv_members(source, members: str) -> list[tuple[str, int, int]]:
    """Name, start and end of the CSV members of an open archive, from its directory alone."""
    zf = zipfile.ZipFile(source)
    infos = zf.infolist()
    starts = sorted({i.header_offset for i in infos} | {zf.start_dir})
    ends = dict(zip(starts[:-1], starts[1:]))
    csvs = [(i.filename, i.header_offset, ends.get(i.header_offset, zf.start_dir)) for i in infos if not i.is_dir() and _is_csv_member(i.filename)]
    return csvs[:1] if members == "first" else csvs


def describe_member(zf: zipfile.ZipFile, member: str):
    """What is wrong with a member, its header as in ``describe_header``, and its rows, reading it through."""
    try:
        header = describe_header(_read_header(zf, member))
        rows = _count_data_rows(zf, member)
    except READ_ERRORS:
        return "unreadable", None, None, None, None
    return None if resolve_start_header(header[0]) else "no_start_column", *header, rows


# Reasons to skip an archive; the first that applies is given.
REASONS = ("unreadable", "no_csv", "no_start_column")
PART_SCHEMA = "path string, member string, reason string, length bigint, start bigint, part binary, directory_start bigint, directory binary"
DESCRIPTION_SCHEMA = (
    "path string, reason string, member string, columns array<string>, start_header string, "
    "missing_required array<string>, data_rows bigint"
)


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` so archives (or members) run in separate tasks."""
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    n = int(setting) if str(setting).isdigit() else df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n, *keys)


def member_parts(archives: DataFrame, marker: str, members: str) -> DataFrame:
    """One row per CSV member of the discovered archives, each in its own task.

    A member of a listed content takes its own bytes and the archive's directory along. An
    archive that cannot be opened or holds no CSV has one row with the reason.
    """

    def split(batches):
        import pyarrow as pa

        schema = pa.schema([
            ("path", pa.string()), ("member", pa.string()), ("reason", pa.string()), ("length", pa.int64()),
            ("start", pa.int64()), ("part", pa.binary()), ("directory_start", pa.int64()), ("directory", pa.binary()),
        ])
        for batch in batches:
            contents = batch.column("content") if "content" in batch.schema.names else None
            for i, path in enumerate(batch.column("path").to_pylist()):
                content = None if contents is None else contents[i].as_py()
                try:
                    with open_archive(path, content) as source:
                        found = csv_members(source, members)
                except READ_ERRORS:
                    yield pa.RecordBatch.from_pylist([{"path": path, "reason": "unreadable"}], schema=schema)
                    continue
                if not found:
                    yield pa.RecordBatch.from_pylist([{"path": path, "reason": "no_csv"}], schema=schema)
                for member, start, end in found:
                    row = {"path": path, "member": member}
                    if content is not None:
                        directory = zipfile.ZipFile(io.BytesIO(content)).start_dir
                        row |= {"length": len(content), "start": start, "part": content[start:end]}
                        row |= {"directory_start": directory, "directory": content[directory:]}
                    yield pa.RecordBatch.from_pylist([row], schema=schema)

    columns = [c for c in ("path", "content") if c in archives.columns]
    files = _spread(discovered(archives, marker).select(*columns), "path")
    return _spread(files.mapInArrow(split, PART_SCHEMA), "path", "member")


def _each_member(batches):
    """``row, open archive`` of every member in the batches; the archive is None where a reason is known."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            if row["reason"]:
                yield row, None
            elif row["part"] is None:
                with open_archive(row["path"], None) as source:
                    yield row, zipfile.ZipFile(source)
            else:
                pieces = [(row["start"], row["part"]), (row["directory_start"], row["directory"])]
                yield row, zipfile.ZipFile(io.BufferedReader(Pieces(row["length"], pieces), 1 << 20))


def described_members(archives: DataFrame, marker: str, members: str) -> DataFrame:
    """Every member read through, with ``reason`` where it makes ingest skip the archive."""

    def describe(batches):
        import pyarrow as pa

        names = ("reason", "member", "columns", "start_header", "missing_required", "data_rows")
        texts = pa.list_(pa.string())
        types = (pa.string(), pa.string(), texts, pa.string(), texts, pa.int64())
        schema = pa.schema([("path", pa.string()), *zip(names, types)])
        for row, zf in _each_member(batches):
            reason, *described = (row["reason"], None, None, None, None) if zf is None else describe_member(zf, row["member"])
            values = dict(zip(names, (reason, row["member"], *described)))
            yield pa.RecordBatch.from_pylist([{"path": row["path"], **values}], schema=schema)

    return member_parts(archives, marker, members).mapInArrow(describe, DESCRIPTION_SCHEMA)


def archive_members(archives: DataFrame, marker: str = DEFAULT_MARKER, members: str = "all") -> DataFrame:
    """One row per CSV member (outside ``__MACOSX/``) of each readable discovered archive."""
    # Descriptions hold a header and a few numbers; the members' rows are not kept.
    same = Window.partitionBy("path")
    damaged = F.max(F.coalesce(F.col("reason") == "unreadable", F.lit(False))).over(same)
    described = described_members(archives, marker, members).withColumn("damaged", damaged)
    return described.where("not damaged and member is not null").select(
        F.col("path").alias("archive_path"), "member", "columns", "start_header", "missing_required", "data_rows"
    )


def archive_rejects(archives: DataFrame, marker: str = DEFAULT_MARKER, members: str = "all") -> DataFrame:
    """``path, reason`` of each discovered archive that ingest skips whole."""
    order = F.array_position(F.lit(list(REASONS)), F.col("reason"))
    bad = described_members(archives, marker, members).where("reason is not null")
    return bad.groupBy("path").agg(F.min_by("reason", order).alias("reason"))


INGEST_SCHEMA = (
    "archive_path string, member string, line bigint, "
    + ", ".join(f"{c} string" for c in TEXT_COLUMNS)
    + ", extra map<string, string>"
)


def _extra_map(columns: list, keys: list[str], n: int):
    """A map column of the given text columns, built without a row loop."""
    import numpy as np
    import pyarrow as pa

    k = len(keys)
    if k == 0:
        offsets = pa.array(np.zeros(n + 1, dtype=np.int32), pa.int32())
        return pa.MapArray.from_arrays(offsets, pa.array([], pa.string()), pa.array([], pa.string()))
    offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32), pa.int32())
    order = np.arange(n * k).reshape(k, n).T.reshape(-1)
    items = pa.concat_arrays([c.cast(pa.string()) for c in columns])
    names = pa.array(np.tile(np.array(keys, dtype=object), n), pa.string())
    return pa.MapArray.from_arrays(offsets, names, items.take(pa.array(order)))


def _arrow_batch(path: str, member: str, first_line: int, names: list[str], columns: list):
    """One ingest batch from text columns named by the (renamed) header."""
    import pyarrow as pa

    n = len(columns[0]) if columns else 0
    data = {
        "archive_path": pa.array([path] * n, pa.string()),
        "member": pa.array([member] * n, pa.string()),
        "line": pa.array(range(first_line, first_line + n), pa.int64()),
    }
    index = {name: i for i, name in enumerate(names)}
    for c in TEXT_COLUMNS:
        data[c] = columns[index[c]] if c in index else pa.nulls(n, pa.string())
    others = [i for i, name in enumerate(names) if name not in TEXT_COLUMNS]
    data["extra"] = _extra_map([columns[i] for i in others], [names[i] for i in others], n)
    return pa.table(data)


def _member_batches(zf: zipfile.ZipFile, member: str, path: str, batch_rows: int):
    """Parse one CSV member into Arrow batches of the ingest schema.

    PyArrow's reader handles well-formed members. If a row has more or fewer
    fields than the header, the rest of the member is read with Python's csv
    reader instead: short rows are padded with NULLs and surplus fields are kept
    in ``extra``, so no row is lost.
    """
    import pyarrow as pa
    import pyarrow.csv as pacsv

    names = current_names(_read_header(zf, member))
    done = 0
    try:
        with zf.open(member) as fh:
            reader = pacsv.open_csv(
                fh,
                read_options=pacsv.ReadOptions(
                    column_names=[f"c{i}" for i in range(len(names))], skip_rows=1, block_size=1 << 22
                ),
                parse_options=pacsv.ParseOptions(newlines_in_values=True),
                convert_options=pacsv.ConvertOptions(
                    column_types={f"c{i}": pa.string() for i in range(len(names))},
                    null_values=MISSING_TOKENS,
                    strings_can_be_null=True,
                    quoted_strings_can_be_null=True,
                ),
            )
            for rb in reader:
                if rb.num_rows == 0:
                    continue
                table = _arrow_batch(path, member, done + 1, names, rb.columns)
                done += rb.num_rows
                yield from table.to_batches(max_chunksize=batch_rows)
    except pa.ArrowInvalid:
        yield from _member_batches_python(zf, member, path, batch_rows, names, done)


def _member_batches_python(zf, member: str, path: str, batch_rows: int, names: list[str], skip: int):
    """Read a member with ragged rows, after the ``skip`` records already delivered."""
    missing = set(MISSING_TOKENS)
    width = len(names)
    with zf.open(member) as raw:
        text = io.TextIOWrapper(raw, encoding="utf-8-sig", errors="replace", newline="")
        csv.field_size_limit(2**31 - 1)
        rows = csv.reader(text)
        next(rows, None)
        widest = width
        buffer = []
        line = 0
        for row in rows:
            if not row:
                continue
            line += 1
            if line <= skip:
                continue
            buffer.append([None if v in missing else v for v in row])
            widest = max(widest, len(row))
            if len(buffer) >= batch_rows:
                yield from _python_batch(path, member, line - len(buffer) + 1, names, buffer, widest)
                buffer, widest = [], width
        if buffer:
            yield from _python_batch(path, member, line - len(buffer) + 1, names, buffer, widest)


def _python_batch(path: str, member: str, first_line: int, names: list[str], rows: list, widest: int):
    import pyarrow as pa

    all_names = names + [f"_field{i + 1}" for i in range(len(names), widest)]
    columns = [
        pa.array([r[i] if i < len(r) else None for r in rows], pa.string()) for i in range(widest)
    ]
    yield from _arrow_batch(path, member, first_line, all_names, columns).to_batches()


def ingest_trip_archives(
    archives: DataFrame,
    marker: str = DEFAULT_MARKER,
    members: str = "all",
    batch_rows: int = 65_536,
) -> DataFrame:
    """Trip rows of every discovered archive that is not skipped, all values as text.

    All members are checked first, each read through once, and an archive is skipped whole
    when it is unreadable, holds no CSV or has a member without a start column; see
    ``archive_rejects`` for those. Headers of the current and the older layout fill the
    same columns, in any case; any other header lands in ``extra``. Type the result with
    ``typed_archive_trips``.
    """

    def ingest(batches):
        for row, zf in _each_member(batches):
            yield from _member_batches(zf, row["member"], row["path"], batch_rows)

    rejects = materialize(archive_rejects(archives, marker, members), "archive-rejects")
    usable = join_small(member_parts(archives, marker, members), rejects.select("path"), "path", "leftanti")
    return usable.mapInArrow(ingest, INGEST_SCHEMA)


def typed_archive_trips(raw: DataFrame) -> DataFrame:
    """Type ingested text: times to ``timestamp_ntz`` (UTC clock), positions to double."""
    from ridelens.functions.columns import parse_timestamp, to_number

    out = raw
    for c in ("started_at", "ended_at"):
        out = out.withColumn(c, parse_timestamp(c))
    for c in ("start_lat", "start_lng", "end_lat", "end_lng"):
        out = out.withColumn(c, to_number(c))
    return out.withColumn("date", F.to_date("started_at"))


def read_zipped_csv(
    archives: DataFrame, marker: str = DEFAULT_MARKER, members: str = "all", columns=None
) -> DataFrame:
    """Text rows of the CSV members of the readable discovered archives.

    ``members='all'`` reads every CSV member (outside ``__MACOSX/``); ``'first'``
    reads only the first one of each archive. ``columns`` keeps only those
    columns (plus the archive path, member and line).
    """
    rows = ingest_trip_archives(archives, marker, members)
    if columns is None:
        return rows
    return rows.select("archive_path", "member", "line", *columns)


def load_trips(
    archives: DataFrame,
    marker: str = DEFAULT_MARKER,
    members: str = "all",
    on_error: str = "skip",
):
    """Typed trips of the monthly archives and the archives skipped whole.

    Returns ``(trips, rejects)``. With ``on_error='fail'`` any rejected archive
    raises instead (this runs the check as a job); zero usable
    archives always raises.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    found = discover_archives(archives, marker).count()
    rejects = archive_rejects(archives, marker, members)
    if on_error == "fail":
        bad = rejects.first()
        if bad:
            raise ValueError(f"archive {bad['path']} cannot be read: {bad['reason']}")
    elif rejects.count() == found:
        raise FileNotFoundError("no usable trip archive")
    return typed_archive_trips(ingest_trip_archives(archives, marker, members)), rejects
