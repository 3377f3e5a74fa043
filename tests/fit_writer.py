"""A minimal FIT activity writer for tests: a file_id message and record messages, or any others.

Test input only: it encodes the documented FIT layout independently of the reader
(struct packing per message, CRC computed bit by bit).
"""

from __future__ import annotations

import io
import struct
import zipfile

FIT_EPOCH = 631065600


def _crc(data: bytes) -> int:
    crc = 0
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ 0xA001 if crc & 1 else crc >> 1
    return crc


# record fields: (field number, size, base type, struct format)
RECORD_FIELDS = {
    "timestamp": (253, 4, 0x86, "I"),
    "position_lat": (0, 4, 0x85, "i"),
    "position_long": (1, 4, 0x85, "i"),
    "altitude": (2, 2, 0x84, "H"),
    "heart_rate": (3, 1, 0x02, "B"),
    "cadence": (4, 1, 0x02, "B"),
    "distance": (5, 4, 0x86, "I"),
    "speed": (6, 2, 0x84, "H"),
    "power": (7, 2, 0x84, "H"),
}


def encode(records: list[dict], big_endian: bool = False) -> bytes:
    """Raw values per record (already scaled to FIT units); missing keys are omitted
    from the definition, so every record must carry the same keys."""
    endian = ">" if big_endian else "<"
    body = bytearray()
    # file_id: type (0) = activity (4), as local message 0
    body += bytes([0x40, 0, 1 if big_endian else 0]) + struct.pack(endian + "H", 0) + bytes([1, 0, 1, 0x00])
    body += bytes([0x00, 4])
    keys = list(records[0].keys()) if records else []
    body += bytes([0x41, 0, 1 if big_endian else 0]) + struct.pack(endian + "H", 20) + bytes([len(keys)])
    for key in keys:
        number, size, base, _ = RECORD_FIELDS[key]
        body += bytes([number, size, base])
    fmt = endian + "".join(RECORD_FIELDS[k][3] for k in keys)
    for record in records:
        body += bytes([0x01]) + struct.pack(fmt, *[record[k] for k in keys])
    header = bytearray(struct.pack("<BBHI4s", 14, 0x20, 2132, len(body), b".FIT"))
    header += struct.pack("<H", _crc(bytes(header)))
    data = bytes(header) + bytes(body)
    return data + struct.pack("<H", _crc(data))


def zipped(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def sample_records(start_epoch: int, seconds: int, first_pulse: int = 97, power: bool = True) -> list[dict]:
    """A made-up walk up a hill in steps of one second, in FIT units."""
    semicircles = 2**31 / 180
    track = []
    for s in range(seconds):
        point = {
            "timestamp": start_epoch + s - FIT_EPOCH,
            "position_lat": round((46.55 + s * 1e-5) * semicircles),
            "position_long": round(7.98 * semicircles),
            "altitude": 5 * (1034 + s + 500),
            "distance": 142 * s,
            "speed": 1420,
            "heart_rate": first_pulse + s % 90,
            "cadence": 54 + s % 2,
        }
        track.append(point | ({"power": 265 - s % 7} if power else {}))
    return track


def encode_compressed(records: list[dict]) -> bytes:
    """Like ``encode``, but only the first record carries a full timestamp; later ones
    use compressed-timestamp headers (5-bit offset) with a definition without field 253."""
    keys = [k for k in records[0] if k != "timestamp"]
    body = bytearray()
    body += bytes([0x40, 0, 0]) + struct.pack("<H", 0) + bytes([1, 0, 1, 0x00]) + bytes([0x00, 4])
    full = ["timestamp"] + keys
    body += bytes([0x42, 0, 0]) + struct.pack("<H", 20) + bytes([len(full)])
    for key in full:
        number, size, base, _ = RECORD_FIELDS[key]
        body += bytes([number, size, base])
    body += bytes([0x41, 0, 0]) + struct.pack("<H", 20) + bytes([len(keys)])
    for key in keys:
        number, size, base, _ = RECORD_FIELDS[key]
        body += bytes([number, size, base])
    first = records[0]
    body += bytes([0x02]) + struct.pack("<" + "".join(RECORD_FIELDS[k][3] for k in full), *[first[k] for k in full])
    fmt = "<" + "".join(RECORD_FIELDS[k][3] for k in keys)
    for record in records[1:]:
        header = 0x80 | (1 << 5) | (record["timestamp"] & 0x1F)
        body += bytes([header]) + struct.pack(fmt, *[record[k] for k in keys])
    header = bytearray(struct.pack("<BBHI4s", 12, 0x10, 2132, len(body), b".FIT"))
    data = bytes(header) + bytes(body)
    return data + struct.pack("<H", _crc(data))


def encode_messages(messages: list[tuple[int, dict[int, tuple[str, int]]]], big_endian: bool = False) -> bytes:
    """Messages given as a global number and ``{field number: (struct format, raw value)}``.  Every message defines
    local number 0 anew."""
    bases = {"B": 0x02, "H": 0x84, "i": 0x85, "I": 0x86, "f": 0x88}
    endian, body = ">" if big_endian else "<", bytearray()
    for number, fields in messages:
        body += bytes([0x40, 0, big_endian]) + struct.pack(endian + "H", number) + bytes([len(fields)])
        for field, (form, _) in fields.items():
            body += bytes([field, struct.calcsize(form), bases[form]])
        body += b"\x00" + b"".join(struct.pack(endian + form, value) for form, value in fields.values())
    data = struct.pack("<BBHI4s", 12, 0x10, 2132, len(body), b".FIT") + bytes(body)
    return data + struct.pack("<H", _crc(data))
