-- with: _hashed
SELECT record_id, text || '<|eot_id|>' AS text FROM _hashed WHERE split = 'train'
