"""Boosted-tree ensembles given as a node table: scoring and path-dependent TreeSHAP.

Node table columns: ``tree_id, node_id, feature, threshold, categories, left_node,
right_node, missing_left, value, cover, weight``. Node 0 is each tree's root. A split goes left
when the value is null and ``missing_left`` is set, or when it is present and either
``value <= threshold`` (numeric) or ``value in categories`` (categorical). A leaf has only
``value``. The prediction is the sum over trees of ``weight x leaf value``.

The ensemble is model parameters of a fixed, small size (checked on load), so it is read once
on the driver and shipped to the tasks: compiled into one Catalyst expression for scoring,
or broadcast to a NumPy kernel for SHAP values and permuted scoring.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Largest node table loaded as a model.
MAX_NODES = 1_000_000



@dataclass
class Node:
    node_id: int
    feature: str | None
    threshold: float | None
    categories: tuple[str, ...] | None
    left: int | None
    right: int | None
    missing_left: bool
    value: float | None
    cover: float


@dataclass
class Tree:
    tree_id: int
    weight: float
    nodes: dict[int, Node] = field(default_factory=dict)

    def is_leaf(self, n: Node) -> bool:
        return n.feature is None

    def child(self, node_id: int | None) -> Node | None:
        """The node a branch points to, or None when the branch leads nowhere."""
        return None if node_id is None else self.nodes.get(node_id)


@dataclass
class Ensemble:
    trees: list[Tree]

    @property
    def split_features(self) -> set[str]:
        return {n.feature for t in self.trees for n in t.nodes.values() if not t.is_leaf(n)}

    @property
    def categorical_features(self) -> set[str]:
        return {n.feature for t in self.trees for n in t.nodes.values()
                if not t.is_leaf(n) and n.categories is not None}


def load_ensemble(nodes: DataFrame) -> Ensemble:
    """Read a node table (repeated rows counted once) into an :class:`Ensemble`."""
    distinct = nodes.dropDuplicates(["tree_id", "node_id"])
    n = distinct.count()
    if n > MAX_NODES:
        raise ValueError(f"node table has {n} rows; larger than the {MAX_NODES} a model may have")
    trees: dict[int, Tree] = {}
    for r in distinct.collect():
        t = trees.setdefault(int(r["tree_id"]), Tree(int(r["tree_id"]), float(r["weight"])))
        t.nodes[int(r["node_id"])] = Node(
            int(r["node_id"]), r["feature"], None if r["threshold"] is None else float(r["threshold"]),
            None if r["categories"] is None else tuple(r["categories"]),
            None if r["left_node"] is None else int(r["left_node"]),
            None if r["right_node"] is None else int(r["right_node"]),
            bool(r["missing_left"]) if r["missing_left"] is not None else False,
            None if r["value"] is None else float(r["value"]), float(r["cover"]))
    return Ensemble([trees[k] for k in sorted(trees)])


# --------------------------------------------------------------------------- Catalyst scoring

def _goes_left(n: Node, col: Column) -> Column:
    if n.categories is not None:
        present = col.isin(*[F.lit(c) for c in n.categories]) if n.categories else F.lit(False)
    else:
        present = col <= F.lit(n.threshold)
    return F.when(col.isNull(), F.lit(bool(n.missing_left))).otherwise(present)


def _tree_expr(t: Tree, node_id: int | None, cols: dict[str, Column]) -> Column:
    n = t.child(node_id)
    if n is None:
        return F.lit(0.0)
    if t.is_leaf(n):
        return F.lit(float(n.value if n.value is not None else 0.0))
    col = cols.get(n.feature, F.col(n.feature))
    return F.when(_goes_left(n, col), _tree_expr(t, n.left, cols)).otherwise(_tree_expr(t, n.right, cols))


def prediction_expr(ens: Ensemble, cols: dict[str, Column] | None = None) -> Column:
    """The ensemble as one expression over the feature columns (whole-stage code generation)."""
    cols = cols or {}
    total = None
    for t in ens.trees:
        term = F.lit(float(t.weight)) * _tree_expr(t, 0, cols)
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def predict(rows: DataFrame, ens: Ensemble, key: str = "contract_id", features: list[str] | None = None,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """``key``, the ``keep`` columns and the ensemble's ``prediction`` for every row."""
    feats = features or sorted(ens.split_features)
    return predict_kernel(rows, ens, feats, key, keep)


def predict_kernel(rows: DataFrame, ens: Ensemble, features: list[str], key: str = "contract_id",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Batch scoring with the broadcast NumPy form of the ensemble (Arrow batches, no shuffle)."""
    spark = rows.sparkSession
    bc = spark.sparkContext.broadcast(Compiled(ens, features))
    fields = {f.name: f for f in rows.schema.fields}
    schema = T.StructType([fields[key], *[fields[k] for k in keep],
                           T.StructField("prediction", T.DoubleType(), False)])
    cols = [key, *[k for k in keep if k != key], *[f for f in features if f != key and f not in keep]]

    def kernel(batches):
        c = bc.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            vals, nulls = c.encode(_batch_columns(batch, c.features))
            pred = c.predict(vals, nulls)
            yield pa.RecordBatch.from_arrays([batch.column(key), *[batch.column(k) for k in keep],
                                              pa.array(pred, type=pa.float64())], names=[key, *keep, "prediction"])

    return rows.select(*cols).mapInArrow(kernel, schema)


# --------------------------------------------------------------------------- NumPy kernels

class Compiled:
    """Array form of an ensemble for batch scoring and SHAP over a fixed feature order."""

    def __init__(self, ens: Ensemble, features: list[str]):
        self.features = list(features)
        self.index = {f: i for i, f in enumerate(self.features)}
        self.vocab: dict[str, dict[str, int]] = {}
        for t in ens.trees:
            for n in t.nodes.values():
                if not t.is_leaf(n) and n.categories is not None:
                    v = self.vocab.setdefault(n.feature, {})
                    for c in n.categories:
                        v.setdefault(c, len(v))
        self.trees = []
        for t in ens.trees:
            splits, leaves = {}, []
            for n in t.nodes.values():
                if t.is_leaf(n):
                    continue
                if n.feature not in self.index:
                    raise ValueError(f"model splits on {n.feature}, which is not among the features")
                cats = None
                if n.categories is not None:
                    cats = np.array(sorted(self.vocab[n.feature][c] for c in n.categories), dtype=np.int64)
                splits[n.node_id] = (self.index[n.feature], n.threshold, cats, n.missing_left)
            # leaf paths: (leaf value, [(split node, goes_left, child/parent cover ratio)])
            stack = [(0, [])] if 0 in t.nodes else []
            while stack:
                nid, path = stack.pop()
                n = t.child(nid)
                if n is None:
                    # a branch to a missing node ends the path with no contribution
                    leaves.append((0.0, path, 0.0))
                    continue
                if t.is_leaf(n):
                    leaves.append((float(n.value if n.value is not None else 0.0), path, n.cover))
                    continue
                for child, left in ((n.left, True), (n.right, False)):
                    c = t.child(child)
                    ratio = c.cover / n.cover if (c is not None and n.cover) else 0.0
                    stack.append((child, path + [(nid, left, ratio)]))
            root_cover = t.nodes[0].cover if 0 in t.nodes else 0.0
            self.trees.append((float(t.weight), splits, leaves, root_cover))
        # Gauss-Legendre points on [0, 1]: n of them integrate polynomials up to degree 2n - 1 exactly, and a
        # path with d distinct features needs degree d - 1
        longest = max((len({splits[nid][0] for nid, _, _ in path}) for _, splits, leaves, _ in self.trees for _, path, _ in leaves), default=0)
        points, weights = np.polynomial.legendre.leggauss(max(1, (longest + 1) // 2))
        self.points, self.point_weights = (points + 1.0) / 2.0, weights / 2.0

    def _encode_arrow(self, f: str, col) -> tuple[np.ndarray, np.ndarray]:
        import pyarrow.compute as pc

        if isinstance(col, pa.ChunkedArray):
            col = col.combine_chunks()
        isnull = col.is_null().to_numpy(zero_copy_only=False)
        if pa.types.is_string(col.type) or pa.types.is_large_string(col.type):
            keys = list(self.vocab.get(f, {}))
            if not keys:
                return np.full(len(col), -1.0), isnull
            idx = pc.index_in(col, value_set=pa.array(keys, type=col.type))
            return pc.fill_null(idx, -1).to_numpy(zero_copy_only=False).astype(np.float64), isnull
        vals = pc.fill_null(col.cast(pa.float64()), 0.0).to_numpy(zero_copy_only=False).astype(np.float64)
        nan = np.isnan(vals)
        vals[nan] = 0.0
        return vals, isnull | nan

    def encode(self, columns: dict) -> tuple[np.ndarray, np.ndarray]:
        """(values, nulls) matrices; categories become vocabulary indexes (-1 when unseen).

        Columns may be Arrow arrays (the fast path, used inside tasks) or Python sequences.
        """
        m = len(next(iter(columns.values()))) if columns else 0
        vals = np.zeros((m, len(self.features)), dtype=np.float64)
        nulls = np.zeros((m, len(self.features)), dtype=bool)
        for f, i in self.index.items():
            col = columns[f]
            if not isinstance(col, (pa.Array, pa.ChunkedArray)):
                col = pa.array(list(col), from_pandas=True)
                if pa.types.is_null(col.type):
                    col = col.cast(pa.float64())
            vals[:, i], nulls[:, i] = self._encode_arrow(f, col)
        return vals, nulls

    @staticmethod
    def _left(split, vals, nulls):
        fi, thr, cats, miss_left = split
        x = vals[:, fi]
        if cats is not None:
            present = np.isin(x.astype(np.int64), cats)
        else:  # a split without a condition sends every known value to the right
            present = x <= thr if thr is not None else np.zeros(len(x), dtype=bool)
        return np.where(nulls[:, fi], bool(miss_left), present)

    def predict(self, vals: np.ndarray, nulls: np.ndarray, trees: list | None = None) -> np.ndarray:
        """The sum over all trees, or over some of ``self.trees``."""
        m = vals.shape[0]
        acc = np.zeros(m, dtype=np.float64)
        for weight, splits, leaves, _ in self.trees if trees is None else trees:
            left = {nid: self._left(s, vals, nulls) for nid, s in splits.items()}
            out = np.zeros(m, dtype=np.float64)
            for value, path, _ in leaves:
                reach = np.ones(m, dtype=bool)
                for nid, goes_left, _ in path:
                    reach &= left[nid] if goes_left else ~left[nid]
                out = np.where(reach, value, out)
            acc += weight * out
        return acc

    def bias(self) -> float:
        total = 0.0
        for weight, _, leaves, root_cover in self.trees:
            mean = sum(v * c for v, _, c in leaves) / root_cover if root_cover else 0.0
            total += weight * mean
        return total

    def shap(self, vals: np.ndarray, nulls: np.ndarray) -> np.ndarray:
        """Path-dependent TreeSHAP values, shape (rows, features).

        For one leaf, the cover-weighted conditional expectation given a feature subset S is
        ``value x prod_j (x_j in S ? o_j : z_j)`` over the distinct features j on the path, where
        o_j says whether the row follows the path at every split on j and z_j is the product of
        the path's cover ratios at those splits. The Shapley value of such a product game is
        ``(o_i - z_i) x integral_0^1 prod_{j != i} (z_j + t (o_j - z_j)) dt``; the integrand is
        a polynomial, so Gauss-Legendre quadrature gives it exactly.
        """
        m = vals.shape[0]
        phi = np.zeros((m, len(self.features)), dtype=np.float64)
        for weight, splits, leaves, _ in self.trees:
            left = {nid: self._left(s, vals, nulls) for nid, s in splits.items()}
            for value, path, _ in leaves:
                if not path:
                    continue
                feats: dict[int, list] = {}
                for nid, goes_left, ratio in path:
                    fi = splits[nid][0]
                    o = left[nid] if goes_left else ~left[nid]
                    if fi in feats:
                        feats[fi][0] = feats[fi][0] & o
                        feats[fi][1] *= ratio
                    else:
                        feats[fi] = [o.copy(), ratio]
                order = list(feats)
                o_mat = np.stack([feats[f][0].astype(np.float64) for f in order])          # (d, m)
                z = np.array([feats[f][1] for f in order], dtype=np.float64)                # (d,)
                factors = z[:, None, None] + self.points[None, :, None] * (o_mat - z[:, None])[:, None, :]  # (d, t, m)
                d = len(order)
                for a, f in enumerate(order):
                    if d == 1:
                        prod = np.ones((len(self.points), m))
                    else:
                        prod = np.prod(np.delete(factors, a, axis=0), axis=0)
                    integral = self.point_weights @ prod                                     # (m,)
                    phi[:, f] += weight * value * (o_mat[a] - z[a]) * integral
        return phi


def _batch_columns(batch: pa.RecordBatch, names: list[str]) -> dict[str, pa.Array]:
    return {n: batch.column(n) for n in names}


def shap_values(rows: DataFrame, ens: Ensemble, features: list[str], key: str = "contract_id",
                extra: tuple[str, ...] = ()) -> DataFrame:
    """Per row: SHAP values (array in ``features`` order), the bias and the prediction.

    Runs as an Arrow-batched NumPy kernel over row partitions; the compiled ensemble is
    broadcast once. Columns listed in ``extra`` are passed through unchanged.
    """
    spark = rows.sparkSession
    compiled = Compiled(ens, features)
    bc = spark.sparkContext.broadcast(compiled)
    base = compiled.bias()
    fields = {f.name: f for f in rows.schema.fields}
    schema = T.StructType([fields[key], T.StructField("shap", T.ArrayType(T.DoubleType()), False),
                           T.StructField("bias", T.DoubleType(), False),
                           T.StructField("prediction", T.DoubleType(), False),
                           *[fields[e] for e in extra]])

    def kernel(batches):
        c = bc.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            vals, nulls = c.encode(_batch_columns(batch, c.features))
            phi = c.shap(vals, nulls)
            pred = c.predict(vals, nulls)
            shap_arr = pa.FixedSizeListArray.from_arrays(pa.array(phi.reshape(-1), type=pa.float64()), len(c.features))
            cols = [batch.column(key), shap_arr.cast(pa.list_(pa.float64())),
                    pa.array(np.full(batch.num_rows, base), type=pa.float64()), pa.array(pred, type=pa.float64())]
            cols += [batch.column(e) for e in extra]
            yield pa.RecordBatch.from_arrays(cols, names=[key, "shap", "bias", "prediction", *extra])

    src = rows.select(key, *[f for f in features if f != key], *[e for e in extra if e not in features and e != key])
    return src.mapInArrow(kernel, schema)


def permuted_losses(rows: DataFrame, ens: Ensemble, features: list[str], label: str = "ct", key: str = "contract_id",
                    repeats: int = 15, seed: int = 42, bucket_rows: int = 5_000) -> DataFrame:
    """(repeat, feature, delta): the rise in the sum of squared errors when one feature is shuffled.

    One shuffle deals the rows into hash buckets of about ``bucket_rows``; within a bucket every repeat and
    feature gets a permutation of its own, drawn from ``seed``. Only the trees that split on a feature are
    scored again, so a feature that the model never uses gives exactly 0.
    """
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(Compiled(ens, features))
    buckets = max(1, -(-rows.count() // bucket_rows))
    schema = T.StructType([T.StructField("repeat", T.IntegerType()), T.StructField("feature", T.StringType()),
                           T.StructField("delta", T.DoubleType())])

    def losses(bucket: tuple, rows: pa.Table) -> pa.Table:
        model, out = shared.value, []
        rows = rows.sort_by(key)
        label_values = rows[label].to_numpy().astype(np.float64)
        vals, nulls = model.encode({f: rows[f] for f in model.features})
        error = label_values - model.predict(vals, nulls)
        for j, feature in enumerate(model.features):
            trees = [t for t in model.trees if any(split[0] == j for split in t[1].values())]
            own = model.predict(vals, nulls, trees)
            for repeat in range(repeats):
                donor = np.random.default_rng([seed, bucket[0].as_py(), repeat, j]).permutation(len(vals))
                swapped, missing = vals.copy(), nulls.copy()
                swapped[:, j], missing[:, j] = vals[donor, j], nulls[donor, j]
                change = model.predict(swapped, missing, trees) - own
                out.append((repeat, feature, float((change * (change - 2 * error)).sum())))
        return pa.table([pa.array(c) for c in zip(*out)], names=schema.names).cast(to_arrow_schema(schema))

    return (rows.select(key, label, *features).withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), key), F.lit(buckets)))
            .groupBy("_bucket").applyInArrow(losses, schema))
