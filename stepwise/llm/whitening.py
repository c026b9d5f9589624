"""Whitening of whole-number vectors from exact cross-products.

Tasks store the vectors bit by bit: for every dimension and binary digit, the
digits of many rows are packed into 64-bit words. The cross-product of two
dimensions is then a sum of population counts of ANDed words, each weighted by
the value of its two digits. These are whole numbers, so neither the number of
rows nor their distance from zero costs any precision. The covariance is centred
as a whole number too, and only then becomes a double.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.batches import slices

#: Rows whose digits are packed together; a multiple of 64.
BLOCK = 65_536

#: Digit weights are summed in groups of this many bits, as one 64-bit number
#: can't hold the products of large entries.
GROUP = 24


def cross_products(shifted: np.ndarray, bits: int) -> np.ndarray:
    """Sums over all rows of the products of every two columns, from digit planes.

    ``shifted`` holds whole numbers from 0 to 2**bits - 1. Entry [g, i, j] of
    the result, for i <= j, counts in units of 2**(24 * g).
    """
    rows, dims = shifted.shape
    words = -(-rows // 64)
    planes = np.zeros((dims, bits, words * 8), np.uint8)
    columns = np.ascontiguousarray(shifted.T)
    for bit in range(bits):
        packed = np.packbits(columns >> np.uint64(bit) & np.uint64(1) != 0, axis=1)
        planes[:, bit, :packed.shape[1]] = packed
    planes = planes.view(np.uint64)
    out = np.zeros((-(-2 * bits // GROUP), dims, dims), np.int64)
    for i in range(dims):
        for a in range(bits):
            counts = np.bitwise_count(planes[i:] & planes[i, a]).sum(axis=2, dtype=np.int64)
            for b in range(bits):
                out[(a + b) // GROUP, i, i:] += counts[:, b] << (a + b) % GROUP
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def exact_covariance(vectors: DataFrame, low: int, bits: int, dims: int) -> tuple[int, list[int], np.ndarray]:
    """Number of rows n, the columns' sums above ``low``, and n*n times the
    covariance of every two columns, all as Python integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, n = 0, [], 0

        def counted():
            rows = np.concatenate(waiting).astype(np.uint64) - np.uint64(low % 2**64)     # modulo 2**64, so exact
            # A column of ones makes its cross-products the sums of the others.
            return total + cross_products(np.column_stack([rows, np.ones(len(rows), np.uint64)]), bits)

        for batch in slices(batches, BLOCK // 8):
            waiting.append(_matrix(batch.column(0)))
            n += batch.num_rows
            if n >= BLOCK:
                total, waiting, n = counted(), [], 0
        if waiting:
            total = counted()
        if not isinstance(total, int):
            group, i, j = np.indices(total.shape).reshape(3, -1)
            upper = i <= j
            yield pa.record_batch({"g": group[upper], "i": i[upper], "j": j[upper], "total": total.ravel()[upper]})

    sums = (vectors.select("vector").mapInArrow(run, "g long, i long, j long, total long")
            .groupBy("g", "i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    products = np.zeros((dims + 1, dims + 1), object)
    for g, i, j, total in sums.collect():                # one row for each pair of dimensions
        products[i, j] += int(total) << GROUP * g
    n, column_sums = products[dims, dims], products[:dims, dims]
    upper = np.triu(n * products[:dims, :dims] - np.outer(column_sums, column_sums))
    return n, column_sums.tolist(), upper + np.triu(upper, 1).T


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project every vector on the principal components, each scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``vector``, an array of longs without nulls
    and of one length (another length raises ValueError). Returns one row for
    each input row: ``vec_id``, ``n`` (all rows), ``deviation`` (decimal: the sum
    over all dimensions of (n * entry - column sum)^2, exact), ``whitened`` (an
    array by falling variance), ``explained`` (each component's share of the
    total variance) and ``identity_error``, the largest absolute entry of the
    measured covariance of ``whitened`` minus the identity.

    Components without variance, as among equal vectors, have null in
    ``whitened``. Repeated rows and repeated or null ids all count; other
    columns are ignored; an empty table gives an empty result. Only the d x d
    covariance of d dimensions reaches the driver.
    """
    schema = ("vec_id long, n long, deviation decimal(38,0), whitened array<double>, "
              "explained array<double>, identity_error double")
    vectors = vectors.selectExpr("vector", "cast(vec_id as bigint) vec_id")
    low, high, dims, longest = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")),
                                           F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if low is None:
        return vectors.sparkSession.createDataFrame([], schema)
    if dims != longest:
        raise ValueError(f"vectors have from {dims} to {longest} entries; one length is needed")
    n, sums, covariance = exact_covariance(vectors, low, max(1, (high - low).bit_length()), dims)
    values, directions = np.linalg.eigh((covariance / (n * n)).astype(float))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    total = float(sum(covariance.diagonal()) / (n * n))
    varied = values > total * 1e-12
    scaled = directions[:, varied] / np.sqrt(values[varied])
    mean = np.array([s / n for s in sums])
    fits = dims * (n * (high - low)) ** 2 < 2**63        # else Python's integers keep it exact
    missing = [None] * int((~varied).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            rows = _matrix(batch.column(0)) - low if fits else _matrix(batch.column(0)).astype(object) - low
            apart = rows * n - np.array(sums, rows.dtype)
            projected = (rows.astype(float) - mean) @ scaled
            yield pa.record_batch([
                batch.column(1), pa.array([int(x) for x in (apart * apart).sum(axis=1)], pa.decimal128(38)),
                pa.array([row + missing for row in projected.tolist()], pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"])

    found = vectors.mapInArrow(run, "vec_id long, deviation decimal(38,0), whitened array<double>")
    k = int(varied.sum())
    pairs = [F.avg(F.col("whitened")[i] * F.col("whitened")[j]) - float(i == j) for i in range(k) for j in range(i, k)]
    error = max(map(abs, found.agg(*pairs).first())) if pairs else 0.0
    explained = F.array(*[F.lit(float(v / total)) if total else F.lit(None).cast("double") for v in values])
    return found.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        explained.alias("explained"), F.lit(error).alias("identity_error"))
