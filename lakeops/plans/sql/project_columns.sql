SELECT path, owner, mode FROM path_inventory
