SELECT ticker, sector_name, sector_id FROM first_sectors LEFT JOIN dim_sector USING (sector_name)
