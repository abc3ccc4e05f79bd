"""DuckDB SQL equivalents of the photo catalogue jobs, run against the `image_files` view."""

FILE_MANIFEST = """
SELECT path, regexp_extract(path, '(?s)^(.*)/', 1) AS folder, string_split(path, '/')[-1] AS file_name,
       translate(regexp_extract(file_name, '[.]([^.]*)$', 1),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS extension,
       (len(string_split(path, '/')) - 1)::INT AS depth, octet_length(content) AS n_bytes, modified_at
FROM image_files"""


def _little_endian_sql(offset: int, n_bytes: int = 4) -> str:
    hex_digits = " || ".join(
        f"hex(content[{pos}:{pos}])" for pos in range(offset + n_bytes, offset, -1)
    )
    return f"try_cast('0x' || {hex_digits} AS BIGINT)::HUGEINT"


LABELLED_SCAN = f"""
WITH headers AS (
    SELECT path, string_split(path, '/') AS parts, {_little_endian_sql(18)} AS w, {_little_endian_sql(22)} AS stated,
           if(stated < 2147483648, stated, 4294967296 - stated) AS h, {_little_endian_sql(10)} AS start,
           content[1:2] = 'BM'::BLOB AND {_little_endian_sql(14)} >= 40 AND {_little_endian_sql(28, 2)} = 24
               AND {_little_endian_sql(30)} = 0 AND w > 0 AND h > 0 AND start >= 54
               AND start + (3 * w + 3) // 4 * 4 * h <= octet_length(content) AS readable
    FROM image_files
),
checked AS (
    SELECT *, CASE WHEN len(parts) < 3 OR parts[1] NOT IN ('train', 'valid', 'test') THEN 'misplaced'
                   WHEN path NOT ILIKE '%.bmp' THEN 'not_image' WHEN readable THEN 'ok' ELSE 'unreadable' END AS status
    FROM headers
)
SELECT path, status, split, class_name, class_index, height, width
FROM checked LEFT JOIN (
    SELECT path, parts[1] AS split, parts[2] AS class_name, h::INT AS height, w::INT AS width,
           (dense_rank() OVER (ORDER BY parts[2]) - 1)::INT AS class_index
    FROM checked WHERE status = 'ok'
) USING (path)"""
