"""Image preprocessing and batch embedding with a supplied model.

The model is a parameter: any object with `input_size` (None to keep each
image's own size, or (height, width) to resize first), `dtype` of the values
it takes, and a call taking a batch of shape (n, 3, h, w) and returning (n, d).
It is shipped to each Python worker once per task and fed a few images at a
time, fewer the larger they are, so memory stays bounded whatever the image
count.

:class:`QuadrantMeans` is a deterministic stand-in that needs no weights.
:class:`OnnxModel` runs a real network (for example a CNN exported to
ONNX) when onnxruntime is installed.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenelens.functions import pixels as P
from scenelens.functions import png
from scenelens.session import ship_package


# Values of tensors that a task holds before it hands them on (16 MB).
TENSOR_VALUES = 2 << 20
# Values of preprocessed images from which on they go to the model: a network
# holds many times as many while it runs.
MODEL_VALUES = 1 << 19


class QuadrantMeans:
    """Stand-in model: per image quadrant, the mean of each channel (12 outputs)."""

    input_size = None
    dtype = np.float64
    dimension = 12

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        return np.stack([P.quadrant_means(t) for t in batch]) if len(batch) else np.zeros((0, 12))


# Inference sessions by model file, kept for the life of a Python worker so
# later tasks on the same worker reuse the loaded network.
_ONNX_SESSIONS: dict = {}


class OnnxModel:
    """An ONNX network as an embedding model (loaded once per Python worker).

    `model` is the network's file as bytes, or a path that every executor can read.
    """

    dtype = np.float32

    def __init__(self, model: str | bytes, output_name: str | None = None, input_size=(224, 224)):
        self.model = model
        self.key = hashlib.sha256(model).hexdigest() if isinstance(model, bytes) else model
        self.output_name = output_name
        self.input_size = tuple(input_size)
        self._session = None

    def __getstate__(self):
        state = dict(self.__dict__)
        state["_session"] = None
        return state

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        if self._session is None:
            if self.key not in _ONNX_SESSIONS:
                import onnxruntime

                # Spark runs one task per core, so each network keeps to one thread.
                options = onnxruntime.SessionOptions()
                options.intra_op_num_threads = options.inter_op_num_threads = 1
                _ONNX_SESSIONS[self.key] = onnxruntime.InferenceSession(
                    self.model, options, providers=["CPUExecutionProvider"]
                )
            self._session = _ONNX_SESSIONS[self.key]
        name = self._session.get_inputs()[0].name
        outputs = [self.output_name] if self.output_name else None
        out = self._session.run(outputs, {name: batch.astype(self.dtype, copy=False)})[0]
        return out.reshape(len(batch), -1)


def _valid(row) -> bool:
    h, w, c, data = row
    return (
        h is not None
        and w is not None
        and h >= 1
        and w >= 1
        and c in (1, 2, 3, 4)
        and data is not None
        and len(data) == h * w * c
    )


def read_network(networks: DataFrame, name: str, input_size=(224, 224)) -> OnnxModel:
    """The network called `name` of a model table (model_name, output_name, content).

    One model file comes to the driver and goes out with the tasks that use it.
    """
    row = networks.where(F.col("model_name") == name).select("content", "output_name").first()
    if row is None:
        raise ValueError(f"no network called {name!r}")
    return OnnxModel(bytes(row["content"]), row["output_name"], input_size)


def embedded(images: Iterable[np.ndarray | None], model, batch_size: int = 32) -> list[np.ndarray | None]:
    """The model's output for each RGB image, null for a missing one.

    Images are taken one by one, and at most `batch_size` preprocessed ones, or
    MODEL_VALUES values and one more image, are held at any time; those of equal
    size go to the model together.
    """
    out: list[np.ndarray | None] = []
    waiting = defaultdict(list)
    dtype = getattr(model, "dtype", np.float64)

    def flush():
        for members in waiting.values():
            for (i, _), vector in zip(members, model(np.stack([t for _, t in members]))):
                out[i] = np.asarray(vector, dtype=np.float64)
        waiting.clear()

    for pixels in images:
        if pixels is not None:
            if model.input_size is not None:
                pixels = P.resize_bilinear(pixels, *model.input_size)
            waiting[pixels.shape].append((len(out), P.normalised(pixels, dtype)))
        out.append(None)
        held = [t.size for members in waiting.values() for _, t in members]
        if len(held) == batch_size or sum(held) >= MODEL_VALUES:
            flush()
    flush()
    return out


def embed(image: Column, model=None) -> Column:
    """array<double> embedding of an image-row column (null when undecodable)."""
    ship_package()
    model = model if model is not None else QuadrantMeans()

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _embed(images: pd.DataFrame) -> pd.Series:
        rows = zip(images["height"], images["width"], images["nChannels"], images["data"])
        pixels = (P.rgb(*map(int, row[:3]), row[3]) if _valid(row) else None for row in rows)
        return pd.Series(embedded(pixels, model), dtype=object)

    return _embed(image)


def picture_id(rgb: np.ndarray) -> str:
    """MD5 digest of an RGB image's size and pixels: equal for files that show the same picture."""
    height, width = rgb.shape[:2]
    return hashlib.md5(f"{width}x{height}:".encode() + rgb.tobytes()).hexdigest()


def embed_files(files: DataFrame, model=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode and embed image files in one step: (path, reason, width, height, picture_id, embedding, *keep).

    No pixels leave the step. `reason` is null for a decodable image, else as
    in :func:`scenelens.sources.images.decode_files`. Columns named in `keep`
    pass through unchanged.
    """
    ship_package(files.sparkSession)
    model = model if model is not None else QuadrantMeans()
    result = pa.schema(
        [
            ("reason", pa.string()),
            ("width", pa.int32()),
            ("height", pa.int32()),
            ("picture_id", pa.string()),
            ("embedding", pa.list_(pa.float64())),
        ]
    )

    def _run(batches):
        for batch in batches:
            facts = []

            def decoded():
                for content in batch.column("content"):
                    reason, pixels = png.classify(content.as_py())
                    if pixels is None:
                        facts.append((reason, None, None, None))
                        yield None
                        continue
                    rgb = P.three_channels(pixels)
                    facts.append((reason, rgb.shape[1], rgb.shape[0], picture_id(rgb)))
                    yield rgb

            vectors = embedded(decoded(), model)
            columns = [pa.array(c, f.type) for c, f in zip([*zip(*facts)] or [()] * 4, result)]
            columns.append(pa.array(vectors, result.field("embedding").type))
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), *columns, *[batch.column(c) for c in keep]], ["path", *result.names, *keep]
            )

    schema = T.StructType(
        [
            files.schema["path"],
            T.StructField("reason", T.StringType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("picture_id", T.StringType()),
            T.StructField("embedding", T.ArrayType(T.DoubleType())),
            *[files.schema[c] for c in keep],
        ]
    )
    return files.select("path", "content", *keep).mapInArrow(_run, schema)


def tensors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
    """The tensor of each image row, handed on whenever TENSOR_VALUES values are held."""
    for images in batches:
        out, held = [], 0
        for row in zip(images["height"], images["width"], images["nChannels"], images["data"]):
            values = P.normalised(P.rgb(*map(int, row[:3]), row[3])).reshape(-1) if _valid(row) else None
            out.append(values)
            held += 0 if values is None else len(values)
            if held >= TENSOR_VALUES:
                yield pd.Series(out, dtype=object)
                out, held = [], 0
        if out:
            yield pd.Series(out, dtype=object)


def tensor(image: Column) -> Column:
    """array<double>: the normalised channel-first tensor, no resize."""
    ship_package()
    return F.pandas_udf(tensors, T.ArrayType(T.DoubleType()))(image)


RESIZED = T.StructType(
    [
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("digest", T.StringType()),
    ]
)


def resized(image: Column, height: int = 224, width: int = 224) -> Column:
    """Size and SHA-256 digest of an image-row column's RGB bytes after a bilinear resize."""
    ship_package()

    @F.pandas_udf(RESIZED)
    def _resized(images: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in zip(images["height"], images["width"], images["nChannels"], images["data"]):
            if not _valid(row):
                out.append((None,) * len(RESIZED))
                continue
            pixels = P.resize_bilinear(P.rgb(*map(int, row[:3]), row[3]), height, width)
            out.append((*pixels.shape, pixels.nbytes, hashlib.sha256(pixels.tobytes()).hexdigest()))
        return pd.DataFrame(out, columns=RESIZED.names)

    return _resized(image)
