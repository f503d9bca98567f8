SELECT response_id, pos, site, date, precipitation FROM readings
