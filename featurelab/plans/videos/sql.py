"""DuckDB SQL equivalents of the video jobs, run against views named after the input tables."""

_VALID_VIDEOS = "FROM videos WHERE image_class IS NOT NULL AND frame_spacing >= 1"

SAMPLED_FRAMES = f"""
SELECT DISTINCT video_id, frame_no, frame_no // frame_spacing AS image_no, image_class,
       image_class || '_images_' || video_id || '/' || image_class || '_' || image_no || '.jpg' AS name, content
FROM video_frames JOIN ({_VALID_VIDEOS}) USING (video_id)
WHERE content IS NOT NULL AND frame_no >= 0 AND frame_no % frame_spacing = 0"""

FRAME_DATASET = f"""
SELECT * FROM ({SAMPLED_FRAMES}) kept
WHERE NOT EXISTS (
    FROM video_frames f WHERE f.video_id = kept.video_id AND f.content IS NULL AND f.frame_no <= kept.frame_no
)"""

STORED_PER_VIDEO = f"""
SELECT video_id, count(name) AS n_images, coalesce(sum(octet_length(content)), 0)::BIGINT AS n_bytes,
       max(image_no) AS last_image_no
FROM videos LEFT JOIN ({FRAME_DATASET}) USING (video_id) GROUP BY video_id"""

YIELD_BY_CLASS = f"""
SELECT image_class, count(*) AS n_videos, sum(estimate)::BIGINT AS n_estimated, sum(n_images)::BIGINT AS n_extracted,
       count(*) FILTER (n_images < estimate) AS n_short_videos
FROM (SELECT *, if(n_frames >= 0, (n_frames::HUGEINT + frame_spacing - 1) // frame_spacing, 0) AS estimate {_VALID_VIDEOS})
JOIN ({STORED_PER_VIDEO}) USING (video_id)
GROUP BY image_class"""

HEADER_STATISTICS = """
SELECT video_id, n / nullif(floor(rate), 0) AS seconds_as_written, n / rate AS seconds_standard,
       n // k + 1 AS images_as_written, ((n::HUGEINT + k - 1) // k)::BIGINT AS images_standard
FROM (SELECT video_id, if(n_frames >= 0, n_frames, NULL) AS n, if(frame_spacing >= 1, frame_spacing, NULL) AS k,
             if(isfinite(fps) AND fps > 0, fps, NULL) AS rate
      FROM videos)"""

FRAME_FILES = f"""
SELECT folder || '/' || file AS path, video_id, image_no, octet_length(content) AS n_bytes, content
FROM (SELECT *, replace(replace(image_class, '/', '_'), chr(0), '_') AS c, c || '_images_' || video_id AS folder,
             c || '_' || image_no || '.jpg' AS file
      FROM ({FRAME_DATASET}))
WHERE strlen(folder) <= 255 AND strlen(file) <= 255"""
