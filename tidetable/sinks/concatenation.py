"""Concatenate part files in parallel on a local or mounted file system."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tidetable import files

# A byte range of a part file: (path, offset, length).
_ByteRange = tuple[Path, int, int]

# Hadoop verifies a local file against a hidden checksum file: a header, then a CRC-32 per chunk.
_SUMS_HEADER_BYTES, _SUM_BYTES = 8, 4


def concatenate_files(
    spark: SparkSession,
    directory: str,
    parts: Mapping[str, Sequence[str]],
    stripe_bytes: int,
) -> None:
    """Concatenate files in a local directory; ``parts`` maps each output file to its sources.

    Each task writes one stripe of about ``stripe_bytes`` at a fixed offset, so tasks may run in
    any order and retries are idempotent.
    """
    root = Path(files.to_local_path(spark, directory))
    stripes = []
    for name, sources in parts.items():
        files.write_text_atomic(spark, f"{directory}/{name}", "")
        crc_path = root / f".{name}.crc"
        chunk_size = (
            int.from_bytes(crc_path.read_bytes()[-4:]) if crc_path.exists() else None
        )
        size = (
            math.ceil(stripe_bytes / chunk_size) * chunk_size
            if chunk_size
            else stripe_bytes
        )
        splits = _split_into_stripes([root / source for source in sources], size)
        stripes += [
            (root / name, crc_path, chunk_size, start, ranges)
            for start, ranges in splits.items()
        ]

    # Nested functions are pickled by value, so executors need not have this package installed.
    def write_at(path: Path, offset: int, data: bytes) -> None:
        with path.open("r+b") as file:
            file.seek(offset)
            file.write(data)

    def write_stripe(
        path: Path,
        crc_path: Path,
        chunk_size: int | None,
        start: int,
        ranges: list[_ByteRange],
    ) -> None:
        data = bytearray()
        for source, offset, length in ranges:
            with source.open("rb") as file:
                file.seek(offset)
                data += file.read(length)
        write_at(path, start, data)
        if chunk_size:
            crcs = (
                zlib.crc32(data[i : i + chunk_size])
                for i in range(0, len(data), chunk_size)
            )
            packed = b"".join(crc.to_bytes(_SUM_BYTES) for crc in crcs)
            write_at(
                crc_path, _SUMS_HEADER_BYTES + start // chunk_size * _SUM_BYTES, packed
            )

    if stripes:
        spark.sparkContext.parallelize(stripes, len(stripes)).foreach(
            lambda stripe: write_stripe(*stripe)
        )


def _split_into_stripes(
    sources: Sequence[Path], size: int
) -> dict[int, list[_ByteRange]]:
    """Split the concatenated sources into stripes; return their byte ranges by output offset."""
    stripes, total = defaultdict(list), 0
    for source in sources:
        offset, file_size = 0, source.stat().st_size
        while offset < file_size:
            length = min(file_size - offset, size - total % size)
            stripes[total - total % size].append((source, offset, length))
            offset, total = offset + length, total + length
    return stripes
