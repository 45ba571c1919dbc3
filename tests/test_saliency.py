import numpy as np
from photoz.plans import requests


def brute_force_cam(act, grad, h, w, c):
    """Channel-by-channel weighted sum, ReLU and min-max normalisation before resizing."""
    cam = np.zeros((h, w))
    for k in range(c):
        weight = np.mean([grad[(y * w + x) * c + k] for y in range(h) for x in range(w)])
        for y in range(h):
            for x in range(w):
                cam[y, x] += weight * act[(y * w + x) * c + k]
    cam = np.maximum(cam, 0)
    cam -= cam.min()
    return cam / (cam.max() + 1e-8)


def test_saliency_maps_are_24_by_24_in_unit_range(spark, sf01):
    maps = requests.saliency_maps(spark, sf01).toPandas()
    assert len(maps) > 0 and maps["request_id"].is_unique
    for m in maps["heatmap"]:
        arr = np.asarray(m)
        assert arr.shape == (576,) and arr.min() >= 0.0 and arr.max() <= 1.0
