"""High-pass filtering of long accelerometer series, chunked across tasks.

Each series is cut into chunks of about ``chunk_rows`` rows. Every chunk also
receives at least ``overlap`` rows from each side, enough for the filter's
impulse response to decay below double precision, so the core rows of every
chunk come out as if the whole series had been filtered at once. Padding and
the steady-state start apply only at the true ends of a series.

Chunks consist of whole pieces of time (two minutes by default). The samples of a
piece travel together in one long row, so Spark moves and sorts a few thousandths
of the rows. The row counts of the pieces tell which pieces every chunk needs, and
samples are sorted inside their chunk. The per-chunk kernels are NumPy FFT
convolutions on one ``(subject, chunk)`` group at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycoflow.functions.time import MICROS_PER_SECOND

SAMPLE_RATE_HZ = 32.0
SLOW_RATE_HZ = 4.0
DEFAULT_CUTOFF_HZ = 0.5
BUTTER_ORDER = 4
# filtfilt-style padding: 3 * (filter order + 1) samples of odd reflection.
PAD_ROWS = 3 * (BUTTER_ORDER + 1)
DEFAULT_CHUNK_ROWS = 250_000
PIECES_PER_CHUNK = 64
# Samples transformed at a time, a power of two.
CONV_BLOCK = 1 << 14
# Samples of a slow signal in a piece.
PIECE_ROWS = 4_000
# Pieces counted together.
PIECES_PER_SPAN = 16
# Samples packed at a time; bounds a Python worker's memory.
PACK_ROWS = 200_000
# What a piece is to a chunk: part of its core, and whether the chunk reaches the first or last row of the series.
CORE, AT_START, AT_END = 1, 2, 4
BINS_SCHEMA = "subject_id long, sec long, n long, s double, mn double, mx double, n_at long, s_at double"


def butter_highpass(cutoff_hz: float = DEFAULT_CUTOFF_HZ, fs: float = SAMPLE_RATE_HZ, order: int = BUTTER_ORDER):
    """Digital Butterworth high-pass coefficients ``(b, a)`` by the bilinear transform."""
    k = np.arange(order)
    proto = np.exp(1j * np.pi * (2 * k + order + 1) / (2 * order))
    fs_norm = 2.0
    warped = 2 * fs_norm * np.tan(np.pi * (cutoff_hz / (fs / 2)) / fs_norm)
    poles = warped / proto
    gain = np.real(1.0 / np.prod(-proto))
    zeros = np.zeros(order)
    gain = gain * np.real(np.prod(2 * fs_norm - zeros) / np.prod(2 * fs_norm - poles))
    z_d = (2 * fs_norm + zeros) / (2 * fs_norm - zeros)
    p_d = (2 * fs_norm + poles) / (2 * fs_norm - poles)
    b = gain * np.real(np.poly(z_d))
    a = np.real(np.poly(p_d))
    return b, a


def impulse_response(b: np.ndarray, a: np.ndarray, tol: float = 1e-18) -> np.ndarray:
    """Impulse response of ``b/a`` truncated where it decays below ``tol`` (from the pole radius)."""
    radius = float(np.max(np.abs(np.roots(a)))) if len(a) > 1 else 0.0
    length = 64 if radius == 0 else int(math.ceil(math.log(tol) / math.log(radius))) + 64
    h = np.zeros(length)
    x = np.zeros(length)
    x[0] = 1.0
    nb, na = len(b), len(a)
    for n in range(length):
        acc = 0.0
        for i in range(nb):
            if n - i >= 0:
                acc += b[i] * x[n - i]
        for i in range(1, na):
            if n - i >= 0:
                acc -= a[i] * h[n - i]
        h[n] = acc / a[0]
    return h


def first_order_response(r: float, tol: float = 1e-18) -> np.ndarray:
    """Impulse response ``r**k`` of the one-pole recursion, truncated below ``tol``."""
    length = int(math.ceil(math.log(tol) / math.log(r))) + 8 if 0 < r < 1 else 8
    return r ** np.arange(length)


def _conv(h: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Causal convolution ``y[n] = sum_k h[k] x[n-k]`` with zero initial state, by FFT.

    Long series are transformed in blocks that fit the processor's cache. Each block begins with the ``len(h) - 1``
    samples before it, whose results are dropped.
    """
    n, before = len(x), len(h) - 1
    if n == 0:
        return x.copy()
    size = 1 << int(math.ceil(math.log2(min(n + before, max(CONV_BLOCK, 8 * len(h))))))
    size = max(size, 2)
    step = size - before
    blocks = -(-n // step)
    padded = np.zeros(before + blocks * step)
    padded[before : before + n] = x
    windows = np.lib.stride_tricks.sliding_window_view(padded, size)[::step]
    y = np.fft.irfft(np.fft.rfft(windows) * np.fft.rfft(h, size), size)
    return y[:, before:].reshape(-1)[:n]


def _steady_conv(h: np.ndarray, x: np.ndarray, dc_gain: float) -> np.ndarray:
    """The filter started in steady state for a constant input equal to ``x[0]``."""
    x0 = x[0]
    return _conv(h, x - x0) + x0 * dc_gain


def zero_phase(x: np.ndarray, h: np.ndarray, dc_gain: float, at_start: bool, at_end: bool, pad: int) -> np.ndarray:
    """Forward-backward filtering of one chunk; pads by odd reflection only at true ends."""
    parts = []
    if at_start:
        parts.append(2 * x[0] - x[pad:0:-1])
    parts.append(x)
    if at_end:
        parts.append(2 * x[-1] - x[-2 : -pad - 2 : -1])
    ext = np.concatenate(parts)
    fwd = _steady_conv(h, ext, dc_gain) if at_start else _conv(h, ext)
    rev = fwd[::-1]
    back = _steady_conv(h, rev, dc_gain) if at_end else _conv(h, rev)
    out = back[::-1]
    lo = pad if at_start else 0
    hi = len(out) - pad if at_end else len(out)
    return out[lo:hi]


def recursive_highpass(x: np.ndarray, r: float, g_resp: np.ndarray, at_start: bool) -> np.ndarray:
    """``y[0] = 0``, ``y[n] = (1 + r)/2 * (x[n-1] - x[n]) + r * y[n-1]`` on one chunk."""
    d = np.zeros(len(x))
    d[1:] = (1 + r) / 2 * (x[:-1] - x[1:])
    y = _conv(g_resp, d)
    if at_start and len(y):
        y[0] = 0.0
    return y


def _packed(acc: DataFrame, axes: Sequence[str], piece_seconds: int) -> DataFrame:
    """Samples without nulls as few, long rows: ``subject_id, _span, _piece, samples``.

    ``samples`` holds, for each sample of a piece of time, the microseconds since the piece began and then its axes.
    """
    d = acc.select(
        "subject_id", F.col("ts").cast("timestamp_ntz"), *[F.col(ax).cast("double") for ax in axes]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= PACK_ROWS:
                yield _pack(held, piece_seconds)
                held, rows = [], 0
        if rows:
            yield _pack(held, piece_seconds)

    return d.mapInArrow(pack, "subject_id long not null, _span long not null, _piece long not null, samples array<double>")


def _pack(batches: list[pa.RecordBatch], piece_seconds: int) -> pa.RecordBatch:
    subject, ts, *values = (np.concatenate([b.column(i).to_numpy() for b in batches]) for i in range(batches[0].num_columns))
    us = ts.astype("datetime64[us]").astype("int64")
    piece = -(-us // MICROS_PER_SECOND) // piece_seconds
    samples = np.column_stack([us - _piece_start(piece, piece_seconds), *values])
    new = (subject[1:] != subject[:-1]) | (piece[1:] != piece[:-1])
    if new.sum() > len(us) // 100:  # not in order of time
        order = np.lexsort((piece, subject))
        subject, piece, samples = subject[order], piece[order], samples[order]
        new = (subject[1:] != subject[:-1]) | (piece[1:] != piece[:-1])
    first = np.flatnonzero(np.append(True, new))
    ends = np.append(first, len(us)) * samples.shape[1]
    packed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(samples.ravel()))
    columns = [pa.array(subject[first], pa.int64()), pa.array(piece[first] // PIECES_PER_SPAN), pa.array(piece[first]), packed]
    return pa.RecordBatch.from_arrays(columns, ["subject_id", "_span", "_piece", "samples"])


def _piece_start(piece: np.ndarray, piece_seconds: int) -> np.ndarray:
    """Epoch microseconds before the first sample of a piece, whose seconds are closed on the right."""
    return (piece * piece_seconds - 1) * MICROS_PER_SECOND


def _unpack(table: pa.Table, n_axes: int, piece_seconds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of packed rows, each sample's row, epoch microseconds and axes."""
    packed = table["samples"].combine_chunks()
    samples = packed.flatten().to_numpy().reshape(-1, 1 + n_axes)
    row = np.repeat(np.arange(len(packed)), pc.list_value_length(packed).to_numpy() // (1 + n_axes))
    start = _piece_start(table["_piece"].to_numpy(), piece_seconds)
    return row, start[row] + samples[:, 0].astype("int64"), samples[:, 1:]


def _chunk_pieces(packed: DataFrame, n_axes: int, piece_seconds: int, chunk_rows: int, overlap: int, drop_repeats: bool) -> DataFrame:
    """The pieces of time each chunk needs, as ``subject_id, _piece, chunk, part``."""

    def count(table: pa.Table) -> pa.Table:
        row, us, _ = _unpack(table, n_axes, piece_seconds)
        piece = table["_piece"].to_numpy()[row]
        if drop_repeats and not (us[1:] > us[:-1]).all():
            piece = piece[np.unique(us, return_index=True)[1]]
        piece, rows = np.unique(piece, return_counts=True)
        return pa.table({"subject_id": np.full(len(piece), table["subject_id"][0].as_py()), "_piece": piece, "rows": rows})

    pieces = packed.groupBy("subject_id", "_span").applyInArrow(count, "subject_id long, _piece long, rows long")

    def deal(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_piece")
        piece, rows = pdf["_piece"].to_numpy(), pdf["rows"].to_numpy()
        end = np.cumsum(rows)
        start = end - rows
        _, first = np.unique(start // chunk_rows, return_index=True)
        last = np.append(first[1:], len(piece)) - 1
        lo = np.searchsorted(end, start[first] - overlap, side="right")
        hi = np.searchsorted(start, end[last] + overlap, side="left")
        chunk = np.repeat(np.arange(len(first)), hi - lo)
        at = np.concatenate([np.arange(a, b) for a, b in zip(lo, hi)])
        part = CORE * ((at >= first[chunk]) & (at <= last[chunk])) + AT_START * (lo[chunk] == 0) + AT_END * (hi[chunk] == len(piece))
        return pd.DataFrame({"subject_id": pdf["subject_id"].iloc[0], "_piece": piece[at], "chunk": chunk, "part": part})

    # One row per piece of a subject, so one task can hold them: 260,000 for a year without a break.
    return pieces.groupBy("subject_id").applyInPandas(deal, "subject_id long, _piece long, chunk int, part int")


def _filter_chunks(
    acc: DataFrame, axes: Sequence[str], kernel, fs: float, chunk_rows: int, overlap: int, min_rows: int, drop_repeats: bool,
    finish, schema: str,
) -> DataFrame:
    """Filter the complete-axis rows of each subject in time order and return what ``finish`` makes of each chunk.

    ``finish`` gets the subject, the times in epoch microseconds and the filtered axes of a chunk's core rows. With ``drop_repeats`` repeated times are treated as copies and kept once.
    """
    if chunk_rows < overlap:
        raise ValueError(f"chunk_rows must be at least {overlap}, the reach of the filter")
    piece_seconds = max(1, int(chunk_rows / fs / PIECES_PER_CHUNK))
    # Both the counts and the chunks read this one shuffle.
    complete = acc.dropna(subset=["subject_id", "ts", *axes])
    packed = _packed(complete, axes, piece_seconds).repartition("subject_id", "_span")
    pieces = _chunk_pieces(packed, len(axes), piece_seconds, chunk_rows, overlap, drop_repeats)
    d = packed.join(F.broadcast(pieces), ["subject_id", "_piece"])

    def run(table: pa.Table) -> pa.Table:
        row, t, values = _unpack(table, len(axes), piece_seconds)
        order = np.argsort(t, kind="stable")
        t = t[order]
        if drop_repeats:
            new = np.append(True, t[1:] != t[:-1])
            order, t = order[new], t[new]
        part = table["part"].to_numpy()[row[order]]
        # Whole pieces hold more rows around the core than the filter reaches.
        inner = np.flatnonzero(part & CORE)
        lo, hi = max(inner[0] - overlap, 0), min(inner[-1] + 1 + overlap, len(t))
        at_start, at_end = lo == 0 and bool(part[0] & AT_START), hi == len(t) and bool(part[0] & AT_END)
        order, t, core = order[lo:hi], t[lo:hi], (part[lo:hi] & CORE) > 0
        if at_start and at_end and len(t) < min_rows:
            out = [np.full(int(core.sum()), np.nan) for _ in axes]
        else:
            out = [kernel(values[order, i], at_start, at_end)[core] for i in range(len(axes))]
        return finish(table["subject_id"][0].as_py(), t[core], out)

    return d.groupBy("subject_id", "chunk").applyInArrow(run, schema)


def _filtered_rows(acc: DataFrame, axes: Sequence[str], *settings) -> DataFrame:
    """The filtered axes, row for row."""

    def rows(subject: int, t: np.ndarray, values: list[np.ndarray]) -> pa.Table:
        # NaN from the kernels (short series) is reported as SQL NULL.
        found = [pa.array(v, from_pandas=True) for v in values]
        return pa.table([pa.array(np.full(len(t), subject)), pa.array(t, pa.timestamp("us")), *found], ["subject_id", "ts", *axes])

    schema = "subject_id long, ts timestamp_ntz, " + ", ".join(f"{a} double" for a in axes)
    return _filter_chunks(acc, axes, *settings, rows, schema)


def _zero_phase_settings(cutoff_hz: float, fs: float, chunk_rows: int, drop_repeats: bool) -> tuple:
    b, a = butter_highpass(cutoff_hz, fs)
    h = impulse_response(b, a)
    dc_gain = float(np.sum(b) / np.sum(a))

    def kernel(x, at_start, at_end):
        return zero_phase(x, h, dc_gain, at_start, at_end, PAD_ROWS)

    return kernel, fs, chunk_rows, len(h) + PAD_ROWS + 1, PAD_ROWS + 1, drop_repeats


def _sum_seconds(subject: int, t: np.ndarray, v: np.ndarray, known: np.ndarray) -> pa.Table:
    """Values in order of time summed per second; those not ``known`` count as null."""
    sec = -(-t // MICROS_PER_SECOND)
    first = np.flatnonzero(np.append(True, sec[1:] != sec[:-1])) if len(t) else np.zeros(0, dtype="int64")
    at = known & (t % MICROS_PER_SECOND == 0)

    def total(x):
        return np.add.reduceat(x, first) if len(t) else x

    n, n_at = total(known.astype("int64")), total(at.astype("int64"))
    unknown = total((~known).astype("int64")) > 0
    columns = {
        "subject_id": np.full(len(first), subject),
        "sec": sec[first],
        "n": n,
        "s": pa.array(total(np.where(known, v, 0.0)), mask=n == 0),
        # As in Spark, NaN is larger than any number.
        "mn": pa.array(np.fmin.reduceat(v, first) if len(t) else v, mask=unknown),
        "mx": pa.array(np.maximum.reduceat(v, first) if len(t) else v, mask=unknown),
        "n_at": n_at,
        "s_at": pa.array(total(np.where(at, v, 0.0)), mask=n_at == 0),
    }
    return pa.table(columns)


def movement_bins(
    acc: DataFrame,
    axes: Sequence[str] = ("x", "y", "z"),
    cutoff_hz: float = DEFAULT_CUTOFF_HZ,
    fs: float = SAMPLE_RATE_HZ,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    drop_repeats: bool = False,
) -> DataFrame:
    """The magnitude of the zero-phase filtered axes, one row per subject and second as from ``intervals.second_bins``.

    The seconds are summed where the samples are filtered, so that only these few rows leave the kernel.
    """

    def bins(subject: int, t: np.ndarray, values: list[np.ndarray]) -> pa.Table:
        size = np.sqrt(sum(v * v for v in values))
        return _sum_seconds(subject, t, size, ~np.isnan(size))

    return _filter_chunks(acc, axes, *_zero_phase_settings(cutoff_hz, fs, chunk_rows, drop_repeats), bins, BINS_SCHEMA)


def signal_bins(samples: DataFrame, value: str = "value", fs: float = SLOW_RATE_HZ) -> DataFrame:
    """The non-null samples of a signal, one row per subject and second as from ``intervals.second_bins``.

    Rows of equal subject, time and value count once. Samples travel packed, so a shuffle moves few rows. ``fs`` only
    sets how long a time is packed together.
    """
    piece_seconds = max(1, int(PIECE_ROWS / fs))

    def bins(table: pa.Table) -> pa.Table:
        _, t, values = _unpack(table, 1, piece_seconds)
        order = np.lexsort((values[:, 0], t))
        t, v = t[order], values[order, 0]
        same = (v[1:] == v[:-1]) | (np.isnan(v[1:]) & np.isnan(v[:-1]))
        new = np.append(True, (t[1:] != t[:-1]) | ~same)
        return _sum_seconds(table["subject_id"][0].as_py(), t[new], v[new], np.ones(int(new.sum()), dtype=bool))

    # Unlike dropna, this keeps NaN, which is a value here.
    known = samples.where(F.col("subject_id").isNotNull() & F.col("ts").isNotNull() & F.col(value).isNotNull())
    return _packed(known, [value], piece_seconds).groupBy("subject_id", "_span").applyInArrow(bins, BINS_SCHEMA)


def highpass_zero_phase(
    acc: DataFrame,
    axes: Sequence[str] = ("x", "y", "z"),
    cutoff_hz: float = DEFAULT_CUTOFF_HZ,
    fs: float = SAMPLE_RATE_HZ,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    drop_repeats: bool = False,
) -> DataFrame:
    """Zero-phase 4th-order Butterworth high-pass of each axis, per subject, in time order.

    ``acc`` has ``subject_id``, ``ts`` and the axes. Rows with a null axis are
    left out; samples are taken as evenly spaced at ``fs`` across gaps. A series
    of ``PAD_ROWS`` rows or fewer gets null axes.
    """
    return _filtered_rows(acc, axes, *_zero_phase_settings(cutoff_hz, fs, chunk_rows, drop_repeats))


def highpass_recursive(
    acc: DataFrame,
    axes: Sequence[str] = ("x", "y", "z"),
    cutoff_hz: float = DEFAULT_CUTOFF_HZ,
    fs: float = SAMPLE_RATE_HZ,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    drop_repeats: bool = False,
) -> DataFrame:
    """Single-pole recursive high-pass of each axis with ``r = exp(-2*pi*fc/fs)``.

    ``y[0] = 0`` and ``y[n] = (1 + r) / 2 * (x[n-1] - x[n]) + r * y[n-1]``;
    the sign is the opposite of the textbook form.
    """
    r = math.exp(-2 * math.pi * cutoff_hz / fs)
    g = first_order_response(r)
    overlap = len(g) + 2

    def kernel(x, at_start, at_end):
        return recursive_highpass(x, r, g, at_start)

    return _filtered_rows(acc, axes, kernel, fs, chunk_rows, overlap, 1, drop_repeats)
