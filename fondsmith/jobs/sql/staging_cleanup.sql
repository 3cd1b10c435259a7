SELECT identifier, object_key, size_bytes IS NOT NULL AS staged,
       coalesce(size_bytes, 0) AS freed_bytes
FROM (
    SELECT identifier, CASE upper(replace(origin, ' ', '_'))
        WHEN 'AURORA' THEN 'intake/'
        WHEN 'DIGITIZATION' THEN 'scans/'
        WHEN 'AV_DIGITIZATION' THEN 'scans/av/'
        WHEN 'LEGACY_DIGITAL' THEN 'legacy/'
        ELSE '' END || identifier || '.tar.gz' AS object_key
    FROM packages WHERE origin IS NOT NULL
)
LEFT JOIN staged_archives USING (object_key)
