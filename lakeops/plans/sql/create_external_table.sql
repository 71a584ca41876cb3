SELECT * FROM path_inventory
