"""Archive and PNG readers against arrays the tests encode themselves."""

import numpy as np
import pytest

from scenelens.functions import npz, png
from tests.builders import encode_png, npz_bytes, odd_archive


def test_archive_members_and_statuses():
    rng = np.random.default_rng(0)
    members = {m.name: m for m in npz.read_archive(npz_bytes(odd_archive(rng)))}
    assert members["door"].status == npz.OK and members["door"].n_cols == 512
    assert members["stairs"].status == npz.OK and members["stairs"].n_cols == 256
    assert members["pedestrian"].status == npz.EMPTY and members["pedestrian"].dtype == "float64"
    assert members["junk"].status == npz.PICKLED and members["junk"].matrix is None
    assert members["flat"].status == npz.NOT_2D and members["flat"].n_cols is None
    assert members["Door "].status == npz.OK


def test_pickled_member_is_never_unpickled(monkeypatch):
    import pickle

    def refuse(*args, **kwargs):
        raise AssertionError("unpickling attempted")

    monkeypatch.setattr(pickle, "loads", refuse)
    monkeypatch.setattr(pickle, "load", refuse)
    raw = npz_bytes({"junk": np.array([{"a": 1}], dtype=object)})
    assert npz.read_archive(raw)[0].status == npz.PICKLED


def test_unreadable_archives():
    rng = np.random.default_rng(1)
    raw = npz_bytes({"door": rng.random((4, 8)).astype(np.float32)})
    assert npz.read_archive(raw[: len(raw) // 2]) is None
    assert npz.read_archive(b"") is None
    assert npz.read_archive(b"not a zip") is None


@pytest.mark.parametrize("channels", [1, 2, 3, 4])
def test_png_round_trip_all_filters(channels):
    rng = np.random.default_rng(channels)
    pixels = rng.integers(0, 256, size=(7, 5, channels), dtype=np.uint8)
    decoded = png.decode_png(encode_png(pixels))
    assert decoded.shape == (7, 5, channels)
    assert np.array_equal(decoded, pixels)


def test_png_palette():
    palette = [(255, 0, 0), (0, 255, 0), (0, 0, 255)]
    index = np.array([[0, 1], [2, 0]], dtype=np.uint8)[:, :, None]
    decoded = png.decode_png(encode_png(index, palette=palette))
    assert decoded[1, 0].tolist() == [0, 0, 255]


def test_png_one_pixel_and_reasons():
    one = encode_png(np.array([[[9, 8, 7]]], dtype=np.uint8))
    assert png.classify(one)[0] is None
    assert png.classify(b"")[0] == "empty"
    assert png.classify(b"hello, not an image")[0] == "not_image"
    assert png.classify(one[:-20])[0] == "corrupt"
    assert png.classify(b"\xff\xd8\xff\xe0 jpeg we cannot decode")[0] == "corrupt"
