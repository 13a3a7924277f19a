-- uses: last_writes, staged
SELECT 'lake' AS store, bucket || '/' || object_key AS path, size_bytes, starts_ok, intact FROM objects
UNION ALL
SELECT 'staging', staged_path, size_bytes, starts_ok, intact FROM staged
