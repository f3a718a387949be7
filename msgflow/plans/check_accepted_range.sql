SELECT contact_id, lat FROM contacts WHERE lat < 6 OR lat > 38
