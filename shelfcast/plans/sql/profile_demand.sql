SELECT store_id, item_id, mean, std, cv, segment FROM profiles
