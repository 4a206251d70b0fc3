-- Keys that lead nowhere.
WITH known AS $looked_up_keys
SELECT *, EXISTS (
    FROM known
    WHERE known.lookup_name = asked.lookup_name
        AND known.key_value.trim(' ').translate('abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            = asked.key_value.trim(' ').translate('abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
) AS near_match
FROM (FROM $referring_keys ANTI JOIN known USING (lookup_name, key_value)) AS asked
WHERE lookup_name IN ('product', 'customer', 'category')
