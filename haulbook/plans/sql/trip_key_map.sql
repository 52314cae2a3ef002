SELECT trip, load_id, n_loads FROM km
