-- uses: last_writes
SELECT bucket, object_key, size_bytes, checksum FROM objects
