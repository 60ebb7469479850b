SELECT DISTINCT delivery_id, response_id, position, url,
    timezone('UTC', p.extracted_at) AS partner_at, timezone('UTC', m.extracted_at) AS main_at,
    CASE WHEN p.extracted_at < m.extracted_at THEN 'partner' ELSE 'main' END AS first_feed
FROM story_archive m JOIN partner_stories p USING (url)
WHERE url <> '' AND abs(epoch_us(m.extracted_at) - epoch_us(p.extracted_at)) <= 86400000000
