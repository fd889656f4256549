-- uses: stream_land_claims
SELECT * EXCLUDE (message_id), NULL::TIMESTAMPTZ AS loaded_at FROM stream_land_claims
