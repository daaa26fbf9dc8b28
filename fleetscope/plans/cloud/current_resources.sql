-- The resources of each model's latest readable listings.
-- uses: listing_rows, readable_listings
SELECT * FROM listing_rows WHERE seq IN (SELECT seq FROM readable_listings WHERE is_current)
