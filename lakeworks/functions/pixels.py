"""Per-image pixel kernels (NumPy), applied to whole columns through Arrow batches.

Each kernel takes one image as a small dense array; Spark partitions the
images and the pandas UDFs in ``lakeworks.plans.images`` feed them in batches.
"""

from __future__ import annotations

import numpy as np

# Luma weights for red, green and blue used by the grey conversion.
GREY_WEIGHTS = (0.2125, 0.7154, 0.0721)


def to_grey(pixels: bytes, h: int, w: int, c: int) -> np.ndarray:
    """Bytes in row, column, channel order to an h x w grey image in [0, 1]."""
    a = np.frombuffer(pixels, dtype=np.uint8).astype(np.float64).reshape(h, w, c)
    if c == 1:
        return a[:, :, 0] / 255.0
    r, g, b = GREY_WEIGHTS
    return (r * a[:, :, 0] + g * a[:, :, 1] + b * a[:, :, 2]) / 255.0


def resize_bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resampling at pixel centres, source coordinates clamped to the image."""
    h, w = img.shape
    ys = np.clip((np.arange(out_h) + 0.5) * h / out_h - 0.5, 0, h - 1)
    xs = np.clip((np.arange(out_w) + 0.5) * w / out_w - 0.5, 0, w - 1)
    y0 = np.floor(ys).astype(int)
    x0 = np.floor(xs).astype(int)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    fy = (ys - y0)[:, None]
    fx = (xs - x0)[None, :]
    top = img[np.ix_(y0, x0)] * (1 - fx) + img[np.ix_(y0, x1)] * fx
    bottom = img[np.ix_(y1, x0)] * (1 - fx) + img[np.ix_(y1, x1)] * fx
    return top * (1 - fy) + bottom * fy


def gaussian_kernel(sigma: float, truncate: float = 4.0) -> np.ndarray:
    radius = int(truncate * sigma + 0.5)
    k = np.arange(-radius, radius + 1, dtype=np.float64)
    weights = np.exp(-(k ** 2) / (2 * sigma * sigma))
    return weights / weights.sum()


def _convolve_axis(img: np.ndarray, kernel: np.ndarray, axis: int, mode: str) -> np.ndarray:
    r = len(kernel) // 2
    pad = [(0, 0)] * img.ndim
    pad[axis] = (r, r)
    padded = np.pad(img, pad, mode=mode)
    out = np.zeros_like(img, dtype=np.float64)
    n = img.shape[axis]
    for i, wgt in enumerate(kernel):
        out += wgt * np.take(padded, np.arange(i, i + n), axis=axis)
    return out


def gaussian_blur(img: np.ndarray, sigma: float = 3.0) -> np.ndarray:
    """Separable Gaussian over rows then columns; edges reflect with the edge pixel repeated."""
    k = gaussian_kernel(sigma)
    return _convolve_axis(_convolve_axis(img, k, 1, "symmetric"), k, 0, "symmetric")


def box_blur(img: np.ndarray, size: int = 5) -> np.ndarray:
    """Mean over a size x size window; edges reflect without repeating the edge pixel."""
    k = np.full(size, 1.0 / size)
    return _convolve_axis(_convolve_axis(img, k, 1, "reflect"), k, 0, "reflect")


def block_means(pixels: bytes, h: int, w: int, c: int, block: int = 8) -> np.ndarray:
    """Each byte replaced by the floor of its channel's mean over its block x block tile."""
    a = np.frombuffer(pixels, dtype=np.uint8).astype(np.float64).reshape(h, w, c)
    out = np.empty_like(a)
    for y in range(0, h, block):
        for x in range(0, w, block):
            tile = a[y:y + block, x:x + block, :]
            out[y:y + block, x:x + block, :] = np.floor(tile.reshape(-1, c).mean(axis=0))
    return out.astype(np.int32).ravel()


def slic(img: np.ndarray, n_segments: int = 400, compactness: float = 10.0, iterations: int = 10) -> np.ndarray:
    """Simple linear iterative clustering of an image (row, column, channel; values in [0, 1]): a label per pixel.

    Segments start as the cells of a regular grid of step S. Each round assigns
    every pixel to the best of the nine segments that began around its cell, by
    distance sqrt(dc^2 + (ds / S)^2 m^2), then moves centres to their members'
    means. At the end every connected piece is a segment of its own, unless it is
    smaller than half of a cell and joins a neighbour.
    """
    h, w, channels = img.shape
    step = max(1.0, np.sqrt(h * w / float(n_segments)))
    rows, cols = max(1, round(h / step)), max(1, round(w / step))
    y, x = (a.ravel() for a in np.mgrid[0:h, 0:w])
    cell_y, cell_x = y * rows // h, x * cols // w
    places = np.stack([y, x], axis=1) / step * (compactness / 255.0)
    points = np.hstack([img.reshape(-1, channels), places])
    labels, centres = cell_y * cols + cell_x, np.zeros((rows * cols, points.shape[1]))
    for _ in range(iterations):
        counts = np.bincount(labels, minlength=rows * cols)
        sums = np.stack([np.bincount(labels, p, rows * cols) for p in points.T], axis=1)
        # a segment without pixels keeps its centre
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
        nearest = np.full(h * w, np.inf)
        for down in (-1, 0, 1):
            for right in (-1, 0, 1):
                near_y, near_x = cell_y + down, cell_x + right
                inside = (near_y >= 0) & (near_y < rows) & (near_x >= 0) & (near_x < cols)
                segment = np.where(inside, near_y * cols + near_x, 0)
                distance = np.where(inside, ((points - centres[segment]) ** 2).sum(axis=1), np.inf)
                labels = np.where(distance < nearest, segment, labels)
                nearest = np.minimum(distance, nearest)
    pieces = connected_pieces(labels.reshape(h, w))
    return join_small_pieces(pieces, img.reshape(-1, channels), step * step / 2).astype(np.int32)


def connected_pieces(labels: np.ndarray) -> np.ndarray:
    """Number the connected pieces of pixels with equal labels, from 0; pixels touch along an edge."""
    pieces = np.arange(labels.size).reshape(labels.shape)
    touching = [(np.s_[1:], np.s_[:-1]), (np.s_[:, 1:], np.s_[:, :-1])]
    while True:
        before = pieces.copy()
        for one, other in touching:
            lower = np.where(labels[one] == labels[other], np.minimum(pieces[one], pieces[other]), labels.size)
            pieces[one] = np.minimum(pieces[one], lower)
            pieces[other] = np.minimum(pieces[other], lower)
        pieces = pieces.ravel()[pieces]
        if (pieces == before).all():
            return np.unique(pieces, return_inverse=True)[1].reshape(labels.shape)


def join_small_pieces(pieces: np.ndarray, colours: np.ndarray, smallest: float) -> np.ndarray:
    """A flat label per pixel: pieces of fewer than ``smallest`` pixels join the touching one of the nearest mean colour."""
    flat = pieces.ravel()
    sizes = np.bincount(flat).astype(float)
    sums = np.stack([np.bincount(flat, c) for c in colours.T], axis=1)
    sides = np.concatenate([np.stack([pieces[1:], pieces[:-1]], axis=-1).reshape(-1, 2),
                            np.stack([pieces[:, 1:], pieces[:, :-1]], axis=-1).reshape(-1, 2)])
    touching: dict[int, set[int]] = {i: set() for i in range(len(sizes))}
    for a, b in np.unique(sides[sides[:, 0] != sides[:, 1]], axis=0).tolist():
        touching[a].add(b)
        touching[b].add(a)
    joined = np.arange(len(sizes))
    for piece in np.argsort(sizes, kind="stable").tolist():
        if sizes[piece] >= smallest or not touching[piece]:
            continue
        near = sorted(touching[piece])
        gaps = ((sums[near] / sizes[near, None] - sums[piece] / sizes[piece]) ** 2).sum(axis=1)
        target = near[int(gaps.argmin())]
        joined[joined == piece] = target
        sizes[target] += sizes[piece]
        sums[target] += sums[piece]
        for other in touching.pop(piece):
            touching[other].discard(piece)
            if other != target:
                touching[other].add(target)
                touching[target].add(other)
    return np.unique(joined[flat], return_inverse=True)[1]


def smooth_segments(pixels: bytes, h: int, w: int, c: int) -> bytes:
    """Blur every channel, segment the result, and give each pixel its segment's mean colour, cut to whole numbers."""
    blurred = gaussian_blur(np.frombuffer(pixels, dtype=np.uint8).astype(np.float64).reshape(h, w, c))
    segments = slic(blurred / 255.0)
    sizes = np.bincount(segments)
    means = np.stack([np.bincount(segments, channel) / sizes for channel in blurred.reshape(-1, c).T], axis=1)
    # sums of equal values must not fall below them by rounding
    return np.floor(means + 1e-9).astype(np.uint8)[segments].tobytes()
