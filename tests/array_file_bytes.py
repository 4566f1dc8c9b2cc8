"""Build synthetic netCDF files at the byte level for tests."""

import struct

import numpy as np

CHAR, SHORT, FLOAT, DOUBLE = 2, 3, 5, 6
ROW_COUNT = 50
_TYPE_CODES = {"i1": 1, "S1": CHAR, "i2": SHORT, "i4": 4, "f4": FLOAT, "f8": DOUBLE}


def pack_ints(*values):
    return struct.pack(f">{len(values)}i", *values)


def padded(data):
    return data + b"\0" * (-len(data) % 4)


def name(text):
    return pack_ints(len(text.encode())) + padded(text.encode())


def texts(attributes):
    entries = [
        name(key) + pack_ints(CHAR) + name(text) for key, text in attributes.items()
    ]
    return pack_ints(12 if entries else 0, len(entries)) + b"".join(entries)


def build_array_file(version=1, unlimited=True, **time_attributes):
    """Build a file with interleaved records if ``unlimited``, or contiguous arrays otherwise."""
    fill_attr = (
        pack_ints(12, 1)
        + name("_FillValue")
        + pack_ints(FLOAT, 1)
        + struct.pack(">f", -9.0)
    )
    no_attrs = pack_ints(0, 0)
    fixed_vars = [
        (
            name("bin") + pack_ints(1, 1) + no_attrs + pack_ints(DOUBLE),
            struct.pack(">2d", 0, 1),
        ),
        (
            name("lat") + pack_ints(0) + no_attrs + pack_ints(DOUBLE),
            struct.pack(">d", 44.5),
        ),
    ]
    time_entry = (
        name("time") + pack_ints(1, 0) + texts(time_attributes) + pack_ints(DOUBLE)
    )
    record_vars = [
        (time_entry, lambda n: struct.pack(">d", n / 2)),
        (
            name("deployment") + pack_ints(1, 0) + no_attrs + pack_ints(SHORT),
            lambda n: struct.pack(">h", -n),
        ),
        (
            name("frame_type") + pack_ints(2, 0, 1) + no_attrs + pack_ints(CHAR),
            lambda n: (b"ok", b"D\0")[n % 2],
        ),
        (
            name("beam") + pack_ints(2, 0, 1) + fill_attr + pack_ints(FLOAT),
            lambda n: struct.pack(">2f", n, -9),
        ),
    ]
    if unlimited:
        blocks = fixed_vars + [(entry, encode(0)) for entry, encode in record_vars]
        remaining_records = b"".join(
            padded(encode(n)) for n in range(1, ROW_COUNT) for _, encode in record_vars
        )
    else:
        blocks = fixed_vars + [
            (entry, b"".join(map(encode, range(ROW_COUNT))))
            for entry, encode in record_vars
        ]
        remaining_records = b""

    dimensions = (
        pack_ints(10, 2)
        + name("obs")
        + pack_ints(0 if unlimited else ROW_COUNT)
        + name("bin")
        + pack_ints(2)
    )
    global_attrs = texts({"title": "Trial"})
    header = (
        b"CDF"
        + bytes([version])
        + pack_ints(ROW_COUNT * unlimited)
        + dimensions
        + global_attrs
    )
    header += pack_ints(11, len(blocks))
    data_start = len(header) + sum(len(entry) + 4 + 4 * version for entry, _ in blocks)
    data = b""
    for entry, block in blocks:
        offset = (data_start + len(data)).to_bytes(4 * version, "big")
        header += entry + pack_ints(len(padded(block))) + offset
        data += padded(block)
    return header + data + remaining_records


def build_file_with_variables(seconds, **variables):
    """Build a file from row timestamps and variables given as ``(dims, values[, attributes])``."""
    dim_sizes, entries, blocks = {}, [], []
    variables = {"time": (["obs"], np.array(seconds, "f8")), **variables}
    for var_name, (dims, values, *optional_attrs) in variables.items():
        values = np.asarray(values)
        if values.dtype.kind == "S":
            dims = [*dims, f"string{values.itemsize}"]
            values = values[..., None].view("S1")
        dim_sizes.update(zip(dims, values.shape, strict=True))
        attributes = [
            name(key)
            + pack_ints(DOUBLE, np.size(value))
            + np.array(value, ">f8").tobytes()
            for key, value in dict(*optional_attrs).items()
        ]
        blocks.append(padded(values.astype(values.dtype.newbyteorder(">")).tobytes()))
        entries.append(
            name(var_name)
            + pack_ints(
                len(dims), *map(list(dim_sizes).index, dims), 12, len(attributes)
            )
            + b"".join(attributes)
            + pack_ints(_TYPE_CODES[values.dtype.str[1:]], len(blocks[-1]))
        )
    dimensions = b"".join(
        name(dim) + pack_ints(size) for dim, size in dim_sizes.items()
    )
    header = (
        b"CDF\x01"
        + pack_ints(0, 10, len(dim_sizes))
        + dimensions
        + pack_ints(0, 0, 11, len(entries))
    )
    offset = len(header) + sum(len(entry) + 4 for entry in entries)
    for entry, block in zip(entries, blocks):
        header += entry + pack_ints(offset)
        offset += len(block)
    return header + b"".join(blocks)
