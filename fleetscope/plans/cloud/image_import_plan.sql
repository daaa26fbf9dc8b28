-- uses: current_resources
WITH releases AS (
    SELECT DISTINCT model, virt, unnest(image_series) AS series FROM deployments JOIN recipes USING (recipe)
), architectures AS (
    SELECT DISTINCT model, (CASE WHEN json_valid(detail) THEN detail END) ->> '$.arch' AS arch
    FROM current_resources WHERE kind = 'hypervisor'
), wanted AS (
    SELECT model, series || '-kvm-' || image_arch AS image_name, series, arch, image_arch, image_type, disk_format,
           firmware
    FROM releases JOIN architectures USING (model)
    JOIN (VALUES ('x86_64', 'amd64', 'disk1.img', 'raw', 'bios'), ('aarch64', 'arm64', 'uefi1.img', 'qcow2', 'uefi'))
         AS variants (arch, image_arch, image_type, disk_format, firmware) USING (arch)
    WHERE virt = 'kvm'
    UNION ALL
    SELECT model, series || '-lxd', series, 'x86_64', 'amd64', 'root.tar.xz', 'raw', NULL FROM releases
    WHERE virt = 'lxd'
)
SELECT * FROM wanted
WHERE series IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM current_resources AS image
    WHERE image.model = wanted.model AND kind = 'image' AND res_name = image_name)
